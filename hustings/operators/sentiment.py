"""Lexicon-based sentiment scoring, for whole texts or toward a target.

A text's tone is the sum of its token weights, each negated if a negator occurs in the preceding
three tokens. Its score normalizes the tone to (-1, 1) as in Hutto and Gilbert (2014).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.text import Tokenizer, sentences, treebank_tokens
from hustings.operators.lookups import (
    TEXT_KEY,
    inline_lookup,
    join_by_text,
    require_small,
)

NEGATION_WINDOW = 3
SCORE_NORMALIZATION_ALPHA = 15
MAX_INLINE_WORDS = 50_000


class Lexicon:
    """Scores texts with a table of `word` (lowercase), integer `weight` and `negator`.

    A table of at most `max_inline_words` is inlined to avoid a shuffle, and a larger one is joined
    to the tokens. Streaming DataFrames always use the inline lookup. Both give the same tones.
    """

    def __init__(
        self, table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
    ) -> None:
        self._table = table.select("word", "weight", "negator")
        self._lookup = inline_lookup(self._table, "word", max_inline_words)

    def with_tone(
        self, df: DataFrame, passages: Column, tokenizer: Tokenizer = treebank_tokens
    ) -> DataFrame:
        """Add `tone`, summed over an array of passages. Negation does not span passages."""
        lookup = self._lookup
        if lookup is None and df.isStreaming:
            lookup = inline_lookup(
                self._table, "word", require_small(self._table, "word")
            )
        if lookup is None:
            return self._join_tone(df, passages, tokenizer)

        def add_tone(acc: Column, passage: Column) -> Column:
            return acc + F.coalesce(self._tone(tokenizer(passage), lookup), F.lit(0))

        return df.withColumn(
            "tone", F.aggregate(passages, F.lit(0).cast("bigint"), add_tone)
        )

    @staticmethod
    def _tone(tokens: Column, lookup: Callable[[Column], Column]) -> Column:
        """Sum the signed token weights; `reach` counts the tokens left in the negation window."""

        def update_state(state: Column, entry: Column) -> Column:
            is_negated = state["reach"] > 0
            weight = F.coalesce(entry["weight"], F.lit(0))
            next_state = F.struct(
                (state["tone"] + F.when(is_negated, -weight).otherwise(weight)).alias(
                    "tone"
                ),
                F.when(entry["negator"], NEGATION_WINDOW)
                .otherwise(state["reach"] - 1)
                .alias("reach"),
            )
            return F.when(entry.isNotNull() | is_negated, next_state).otherwise(state)

        entries = F.transform(tokens, lambda token: lookup(F.lower(token)))
        return F.aggregate(
            entries, F.expr("struct(0L AS tone, 0 AS reach)"), update_state
        )["tone"]

    def _join_tone(
        self, df: DataFrame, passages: Column, tokenizer: Tokenizer
    ) -> DataFrame:
        def compute_tones(texts: DataFrame) -> DataFrame:
            parsed_passages = F.from_json("_passages", "array<string>")
            matched_tokens = (
                texts.select(
                    TEXT_KEY, F.posexplode(parsed_passages).alias("passage", "text")
                )
                .select(
                    TEXT_KEY,
                    "passage",
                    F.posexplode(tokenizer("text")).alias("at", "token"),
                )
                .join(self._table, F.lower("token") == F.col("word"))
            )
            window = Window.partitionBy(TEXT_KEY, "passage").orderBy("at")
            is_negated = F.bool_or("negator").over(
                window.rangeBetween(-NEGATION_WINDOW, -1)
            )
            signed_weight = F.when(is_negated, -F.col("weight")).otherwise(
                F.col("weight")
            )
            weights = matched_tokens.select(TEXT_KEY, signed_weight.alias("weight"))
            return weights.groupBy(TEXT_KEY).agg(F.sum("weight").alias("tone"))

        serialized = df.withColumn("_passages", F.to_json(passages)).drop("tone")
        return (
            join_by_text(serialized, "_passages", compute_tones)
            .drop("_passages")
            .fillna({"tone": 0})
        )


def _normalized_score() -> Column:
    tone = F.col("tone").cast("double")
    return tone / F.sqrt(tone * tone + SCORE_NORMALIZATION_ALPHA)


def score_sentiment(
    df: DataFrame,
    text_col: str,
    lexicon: Lexicon,
    tokenizer: Tokenizer = treebank_tokens,
) -> DataFrame:
    """Add each text's overall `tone`, its sign `polarity` and its `score`; all 0 for null text."""
    scored = lexicon.with_tone(df, F.array(text_col), tokenizer)
    return scored.withColumns(
        {"polarity": F.signum("tone").cast("int"), "score": _normalized_score()}
    )


def score_targeted(
    df: DataFrame, text_col: str, target: Column | str, lexicon: Lexicon
) -> DataFrame:
    """Add the `tone`, `sentiment` and `score` of the sentences that contain `target`.

    `target` is a literal phrase or a column of phrases, matched case-insensitively. `sentiment` is
    `positive`, `negative` or `neutral`, and null if the text lacks the target. Only positive and
    negative texts have a score.
    """
    phrase = F.lower(F.lit(target))
    target_sentences = F.filter(
        sentences(text_col), lambda sentence: F.lower(sentence).contains(phrase)
    )
    scored = lexicon.with_tone(df, F.coalesce(target_sentences, F.array()))
    tone = F.col("tone")
    sentiment = (
        F.when(tone > 0, "positive")
        .when(tone < 0, "negative")
        .when(F.lower(text_col).contains(phrase), "neutral")
    )
    return scored.withColumns(
        {"sentiment": sentiment, "score": F.when(tone != 0, _normalized_score())}
    )


def summarize_sentiment(
    scored: DataFrame, by: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Aggregate `score_sentiment` rows per group: `posts`, class counts, mean polarity and score.

    If given, `weight` names the column with the number of posts that each row represents.
    """
    post_count = F.col(weight) if weight else F.lit(1)
    polarity = F.col("polarity")
    class_counts = [
        F.sum(F.when(polarity == sign, post_count).otherwise(0)).alias(name)
        for name, sign in (("positive", 1), ("neutral", 0), ("negative", -1))
    ]
    return scored.groupBy(*by).agg(
        F.sum(post_count).alias("posts"),
        *class_counts,
        F.try_divide(F.sum(post_count * polarity), F.sum(post_count)).alias(
            "mean_polarity"
        ),
        F.try_divide(F.sum(post_count * F.col("score")), F.sum(post_count)).alias(
            "mean_score"
        ),
    )
