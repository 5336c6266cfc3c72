"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps tokens to symbols. Five small transducers, each implementing one rule, are composed
into a single transition table by multiplying their arc weights (Mohri, 1997). As a result, "you
idiot" scores higher than "idiot", while "not an idiot" and "they called me an idiot" score low.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

WORD = "word"
ABUSE = "abuse"
HARM = "harm"
INTENT = "intent"
YOU = "you"
NOT = "not"
SAY = "say"
QUOTE = "quote"
PAUSE = "pause"
STOP = "stop"
LINE = "line"
# Output symbols emitted by the first two transducers on a match.
INSULT, THREAT = "insult", "threat"
ATTACKS = (INSULT, THREAT)
CLAUSE_ENDS = (PAUSE, STOP, LINE)

# Tokens for each symbol. Additional abusive terms are learned from labeled data.
LEXICON = {
    WORD: [],
    ABUSE: "asshole bastard cretin dumbass idiot imbecile jerk moron scumbag stupid".split(),
    HARM: "beat destroy hurt kill murder punch shoot stab strangle".split(),
    INTENT: "'ll ’ll going gonna shall should will".split(),
    YOU: "you your yourself du dich toi tu vous usted".split(),
    NOT: "'t ’t never no nobody not kein nicht nie jamais pas nunca".split(),
    SAY: "called calling claimed said says shouted told wrote sagte dit dijo".split(),
    QUOTE: list('"“”„«»'),
    PAUSE: [",", ";", ":", "but"],
    STOP: list(".!?"),
    LINE: ["\n"],
}
# A term ending in this wildcard matches any longer word with that prefix.
SUFFIX_WILDCARD = "*"
_TOKEN = re.compile(r"""['’](?:t|ll)\b|[^\W\d_]+|["“”„«»,;:.!?\n]""", re.IGNORECASE)

# Maps (state, input symbol) to (next state, output symbol, weight). The initial state is 0.
Transducer = Callable[[Hashable, str], tuple[Hashable, str, float]]
Arcs = list[dict[str, tuple[int, str, float]]]


@dataclass(frozen=True)
class AbusePatterns:
    """The five transducers and their weights. A cue applies to the next `scope` words."""

    threat_weight: float = 1.5
    targeted_weight: float = 2.0
    negated_weight: float = 0.1
    reported_weight: float = 0.2
    scope: int = 3

    def insult(self, state: int, symbol: str) -> tuple[int, str, float]:
        """Tag an abusive term as an insult."""
        return state, INSULT if symbol == ABUSE else symbol, 1.0

    def threat(self, remaining: int, symbol: str) -> tuple[int, str, float]:
        """Tag a harm verb as a threat only within the scope of an intent cue."""
        if symbol == HARM and remaining:
            return remaining, THREAT, self.threat_weight
        return self._countdown(remaining, symbol, INTENT), symbol, 1.0

    def target(self, state: Hashable, symbol: str) -> tuple[Hashable, str, float]:
        """Upweight an attack with a second-person word earlier in its clause or right after it."""
        if symbol in CLAUSE_ENDS:
            return 0, symbol, 1.0
        if state == YOU:
            return YOU, symbol, self.targeted_weight if symbol in ATTACKS else 1.0
        if symbol == YOU and state in ATTACKS:
            counted_weight = self.threat_weight if state == THREAT else 1.0
            return YOU, state, counted_weight * (self.targeted_weight - 1)
        return symbol if symbol in (YOU, *ATTACKS) else 0, symbol, 1.0

    def negation(self, remaining: int, symbol: str) -> tuple[int, str, float]:
        """Downweight an attack within the scope of a negation."""
        if symbol in ATTACKS and remaining:
            return remaining, symbol, self.negated_weight
        return self._countdown(remaining, symbol, NOT), symbol, 1.0

    def reported_speech(
        self, state: Hashable, symbol: str
    ) -> tuple[Hashable, str, float]:
        """Downweight an attack that is quoted or follows a reporting verb in the same sentence."""
        if symbol == QUOTE:
            return 0 if state == QUOTE else QUOTE, symbol, 1.0
        if symbol == LINE or (symbol == STOP and state == SAY):
            return 0, symbol, 1.0
        if symbol == SAY:
            return state or SAY, symbol, 1.0
        return (
            state,
            symbol,
            self.reported_weight if state and symbol in ATTACKS else 1.0,
        )

    def _countdown(self, remaining: int, symbol: str, cue: str) -> int:
        if symbol == cue:
            return self.scope
        return 0 if symbol in CLAUSE_ENDS else max(remaining - 1, 0)

    def cascade(self) -> list[Transducer]:
        """Return the transducers in order; each consumes the output of the previous one."""
        return [
            self.insult,
            self.threat,
            self.target,
            self.negation,
            self.reported_speech,
        ]


def compose(cascade: list[Transducer]) -> Arcs:
    """Compose the transducers, returning the arcs for each reachable combination of states."""
    states = [(0,) * len(cascade)]
    state_ids, arcs = {states[0]: 0}, []
    while len(arcs) < len(states):
        outgoing_arcs = {}
        for input_symbol in LEXICON:
            symbol, weight, next_state = input_symbol, 1.0, ()
            for transducer, state in zip(cascade, states[len(arcs)], strict=True):
                state, symbol, factor = transducer(state, symbol)
                weight = weight * factor
                next_state = (*next_state, state)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            outgoing_arcs[input_symbol] = state_ids[next_state], symbol, weight
        arcs.append(outgoing_arcs)
    return arcs


class AbuseGrammar:
    """Applies the composed patterns using the lexicon and any additional abusive `terms`."""

    def __init__(
        self, terms: Iterable[str] = (), patterns: AbusePatterns | None = None
    ) -> None:
        self._arcs = compose((patterns or AbusePatterns()).cascade())
        self._symbols = dict.fromkeys(terms, ABUSE)
        self._symbols |= {
            token: symbol for symbol, tokens in LEXICON.items() for token in tokens
        }
        stems = [term for term in self._symbols if term.endswith(SUFFIX_WILDCARD)]
        self._stem_lengths = sorted({len(stem) - 1 for stem in stems})

    def trigger_pattern(self) -> str:
        """Build an RE2 prefilter that, ignoring case, matches every text containing an attack."""
        terms = [
            term for term, symbol in self._symbols.items() if symbol in (ABUSE, HARM)
        ]
        words = "|".join(
            re.escape(term) for term in terms if not term.endswith(SUFFIX_WILDCARD)
        )
        stems = [
            re.escape(term[:-1]) for term in terms if term.endswith(SUFFIX_WILDCARD)
        ]
        return "(?:^|[^a-z])(?:" + "|".join([f"(?:{words})(?:[^a-z]|$)", *stems]) + ")"

    def _symbol(self, token: str) -> str:
        if token in self._symbols:
            return self._symbols[token]
        for length in self._stem_lengths:
            if (
                length < len(token)
                and token[:length] + SUFFIX_WILDCARD in self._symbols
            ):
                return ABUSE
        return WORD

    def clauses(self, text: str) -> list[tuple[int, int, str, float]]:
        """Return the character span, most severe attack type and score of each abusive clause."""
        matches = []
        state = 0
        start = 0
        score = 0.0
        kind = INSULT
        for token in _TOKEN.finditer(text + "\n"):
            state, output_symbol, weight = self._arcs[state][
                self._symbol(token[0].lower())
            ]
            if output_symbol in ATTACKS:
                score = score + weight
                kind = THREAT if output_symbol == THREAT else kind
            elif output_symbol in CLAUSE_ENDS:
                if score:
                    matches.append((start, token.start(), kind, score))
                start, score, kind = token.end(), 0.0, INSULT
        return matches
