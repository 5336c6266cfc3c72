"""Chat formatting and loss masking for training on conversations.

A declarative template defines the turn delimiters, the roles to train on and a finite-state
machine for the allowed role order. Conversations are processed in parts of consecutive turns,
so a very long one never has to fit in a single task. The state machine runs over each part from
every state, and the per-part results are then composed in order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.expressions import nested_literal

START, REJECTED = "start", "rejected"
# Transition table: state -> allowed role -> next state.
ALTERNATING_ROLE_TRANSITIONS = {
    START: {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `turn_start`, the role, `role_end`, the text, `turn_end` and `separator`.

    In roles and texts, both turn delimiters, the `reserved` strings and `escape` itself are each
    replaced by `escape` followed by a letter, which prevents content from injecting a turn.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ALTERNATING_ROLE_TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        tokens = (self.turn_start, self.turn_end, *self.reserved)
        suffixes = [token[i:] for token in tokens for i in range(1, len(token))]
        if any(
            token[0].isalpha() or token.startswith(tuple(suffixes)) for token in tokens
        ):
            raise ValueError(
                "A control string must not start with a letter or as another one ends"
            )
        if (
            len(self.escape) != 1
            or self.escape.isalpha()
            or self.escape in "".join(tokens)
        ):
            raise ValueError("The escape must be one sign that no control string holds")

    def _codes(self, in_role: bool) -> list[tuple[Column, Column]]:
        tokens = [self.escape, self.turn_start, self.turn_end, *self.reserved]
        tokens += [self.role_end] * in_role
        return [
            (F.lit(t), F.lit(self.escape + chr(ord("a") + i)))
            for i, t in enumerate(tokens)
        ]

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        """Escape the control strings in a text or role."""
        return reduce(
            lambda so_far, code: F.replace(so_far, *code), self._codes(in_role), text
        )

    def unescaped(self, text: Column, in_role: bool = False) -> Column:
        """Restore the control strings replaced by `escaped`."""
        codes = reversed(self._codes(in_role))
        return reduce(
            lambda so_far, code: F.replace(so_far, *reversed(code)), codes, text
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of (`text`, `loss`) structs."""
        is_trained = role.isin(*self.trained_roles)
        header = F.concat(
            F.lit(self.turn_start), self.escaped(role, True), F.lit(self.role_end)
        )
        spans = (
            (header, F.lit(False)),
            (self.escaped(text), is_trained),
            (F.lit(self.turn_end), is_trained & F.lit(self.train_on_turn_end)),
            (F.lit(self.separator), F.lit(False)),
        )
        return F.array(
            *(F.struct(t.alias("text"), loss.alias("loss")) for t, loss in spans)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def parse_turn(raw_turn: Column) -> Column:
            body = F.substring_index(raw_turn, self.turn_end, 1)
            role, text = (
                F.split(body, _escape_regex(self.role_end), 2)[i] for i in (0, 1)
            )
            role = self.unescaped(role, True)
            text = self.unescaped(text)
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, _escape_regex(self.turn_start)), ""),
            parse_turn,
        )


def _escape_regex(text: str) -> str:
    """Build a Java regex that matches `text` literally."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _validation_state(state: Column, n_accepted: Column) -> Column:
    return F.struct(state.alias("state"), n_accepted.cast("long").alias("accepted"))


def _run_role_transitions(roles: Column, template: ChatTemplate) -> Column:
    """Compute the end state and number of accepted roles for every possible start state."""
    transitions = nested_literal(
        template.transitions, "map<string, map<string, string>>"
    )

    def step(so_far: Column, role: Column) -> Column:
        next_state = F.try_element_at(
            F.try_element_at(transitions, so_far["state"]), role
        )
        n_accepted = so_far["accepted"] + next_state.isNotNull().cast("int")
        return _validation_state(F.coalesce(next_state, F.lit(REJECTED)), n_accepted)

    def run_from_state(state: Column, _arcs: Column) -> Column:
        return F.aggregate(roles, _validation_state(state, F.lit(0)), step)

    return F.map_entries(F.transform_values(transitions, run_from_state))


def _merge_transitions(so_far: Column, outcomes: Column) -> Column:
    outcome = F.try_element_at(F.map_from_entries(outcomes), so_far["state"])
    outcome = F.coalesce(outcome, _validation_state(F.lit(REJECTED), F.lit(0)))
    return _validation_state(outcome["state"], so_far["accepted"] + outcome["accepted"])


def _collect_sorted(*columns: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*columns)))


def _validate_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part with its conversation's validation status, without reading `text`."""
    parts = turns.groupBy("conv_id", "part").agg(
        _collect_sorted("turn", "role")["role"].alias("roles")
    )
    parts = parts.withColumn(
        "outcomes", _run_role_transitions(F.col("roles"), template)
    )
    conversations = parts.groupBy("conv_id").agg(
        _collect_sorted("part", "outcomes").alias("parts")
    )
    end_state = F.aggregate(
        "parts.outcomes", _validation_state(F.lit(START), F.lit(0)), _merge_transitions
    )
    is_rejected = F.col("end.state") == REJECTED
    status = F.when(F.col("end.state").isin(*template.final_states), "valid")
    return conversations.withColumns(
        {"end": end_state, "n_parts": F.size("parts")}
    ).select(
        "conv_id",
        F.posexplode("parts.part").alias("part_no", "part"),
        "n_parts",
        status.when(is_rejected, "out_of_order")
        .otherwise("unfinished")
        .alias("status"),
        F.when(is_rejected, F.col("end.accepted")).alias("first_bad_turn"),
    )


def format_parts(
    conversations: DataFrame, template: ChatTemplate, turns_per_part: int = 256
) -> DataFrame:
    """Format `conversations` (`conv_id`, `turn`, `role`, `text`) in parts of `turns_per_part`.

    Returns `conv_id`, `part_no`, `n_parts`, `segments` (`text`, `loss`) and the conversation's
    validation result: `status` (valid, unfinished or out_of_order) and the zero-based index
    `first_bad_turn`. Invalid conversations are still formatted.

    A null text or role becomes an empty string. Null turn numbers sort last, with ties broken by
    role and text. Duplicate rows count as separate turns. Rows with a null `conv_id` are dropped,
    texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    part = F.call_function("div", F.col("turn").cast("long"), F.lit(turns_per_part))
    turns = conversations.dropna(subset="conv_id").select(
        "conv_id",
        F.coalesce(part, F.lit(2**63 - 1)).alias("part"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    parts = turns.groupBy("conv_id", "part").agg(
        _collect_sorted("turn", "role", "text").alias("turns")
    )
    segments = F.flatten(
        F.transform("turns", lambda t: template.segments(t["role"], t["text"]))
    )
    validated = parts.join(
        _validate_conversations(turns, template), ["conv_id", "part"]
    )
    return validated.withColumn("segments", segments).drop("part", "turns")


def format_conversations(
    conversations: DataFrame, template: ChatTemplate, turns_per_part: int = 256
) -> DataFrame:
    """Merge `format_parts` output into one row per conversation, with full text in `formatted`.

    Only multi-part conversations are shuffled again.
    """
    parts = format_parts(conversations, template, turns_per_part)
    group_cols = ["conv_id", "status", "first_bad_turn"]
    merged_segments = F.flatten(_collect_sorted("part_no", "segments")["segments"])
    multi_part = parts.filter("n_parts > 1").groupBy(group_cols).agg(merged_segments)
    combined = (
        parts.filter("n_parts = 1").select(*group_cols, "segments").union(multi_part)
    )
    return combined.withColumn("formatted", F.array_join("segments.text", ""))


def extract_loss_text(segments: Column, template: ChatTemplate) -> Column:
    """Concatenate and unescape the segments that contribute to the loss."""
    return template.unescaped(
        F.array_join(F.filter(segments, lambda s: s["loss"])["text"], "")
    )
