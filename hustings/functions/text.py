"""Functions for splitting text into tokens, words and sentences.

The tokenizers intentionally differ. For `Don't stop, it's well-known. Go!` they produce:

    treebank_tokens     Do n't stop , it 's well-known . Go !
    plain_words         Do stop it Go
    loose_words         don't stop it's well-known go!
    alnum_words         don t stop it s well known go
    word_punct_tokens   Don ' t stop , it ' s well - known . Go !

Whitespace always means ASCII whitespace, and null text produces a null array.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str
Tokenizer = Callable[[Text], Column]

# Sentinel token for the whole text. Safe because no tokenizer emits the empty string.
TEXT_MARKER = ""

# English clitics at the end of a word.
_CLITIC = r"(?i)(?:n't|'(?:s|re|ve|ll|d|m))(?:[^\p{L}\p{N}]|$)"
_WORD_CHARACTER = r"[\p{L}\p{N}_/]"
# Use a possessive quantifier; a greedy one overflows the stack on long a-b-c-... chains.
_TOKEN = rf"'[A-Za-z]+|{_WORD_CHARACTER}+(?:[-.']{_WORD_CHARACTER}+)*+|\S"
_PLAIN_WORD = rf"(\p{{Alnum}}++)(?![-.']?{_WORD_CHARACTER})"


def extract_all_matches(text: Text, pattern: str, group: int = 0) -> Column:
    """Extract all regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def extract_first_match(text: Text, pattern: str, group: int = 0) -> Column:
    """Extract the first regex match, or null if there is none."""
    return F.get(extract_all_matches(text, pattern, group), 0)


def _detach_clitics(text: Text) -> Column:
    detached = F.when(
        F.contains(text, F.lit("'")), F.regexp_replace(text, _CLITIC, " $0")
    )
    return F.coalesce(detached, text)


def treebank_tokens(text: Text) -> Column:
    """Tokenize into words, clitics and single punctuation marks, preserving case."""
    return extract_all_matches(_detach_clitics(text), _TOKEN)


def plain_words(text: Text) -> Column:
    """Return the `treebank_tokens` that contain only ASCII letters and digits, preserving case."""
    # Other tokens match outside the capture group, so a single pass tokenizes and filters.
    return F.array_remove(
        extract_all_matches(_detach_clitics(text), f"{_PLAIN_WORD}|{_TOKEN}", 1), ""
    )


def loose_words(text: Text) -> Column:
    """Lowercase and split on whitespace and runs of two or more non-alphanumeric characters."""
    return extract_all_matches(
        F.regexp_replace(F.lower(text), "[^0-9a-z]{2,}", " "), r"\S+"
    )


def alnum_words(text: Text) -> Column:
    """Extract runs of ASCII letters and digits from the lowercased text."""
    return extract_all_matches(F.lower(text), "[0-9a-z]+")


def word_punct_tokens(text: Text) -> Column:
    """Tokenize into runs of word characters and runs of punctuation, preserving case."""
    return extract_all_matches(text, r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]+")


def presence_features(text: Text) -> Column:
    """Return the distinct lowercased `word_punct_tokens`, for use as classifier features."""
    return F.array_distinct(word_punct_tokens(F.lower(text)))


def clean_for_scoring(text: Text) -> Column:
    """Replace all but ASCII alphanumerics, dots and colons with spaces, as bulk scorers expect."""
    return F.regexp_replace(text, "[^0-9A-Za-z.:]", " ")


def cleaned_tokens(text: Text) -> Column:
    """Extract the tokens that remain after `clean_for_scoring`."""
    return extract_all_matches(text, r"\p{Alnum}+(?:\.\p{Alnum}+)*+|[.:]")


def with_text_marker(tokenizer: Tokenizer) -> Tokenizer:
    """Wrap a tokenizer to append `TEXT_MARKER`, even for null text, so texts can be counted too."""
    return lambda text: F.array_append(
        F.coalesce(tokenizer(text), F.array()), TEXT_MARKER
    )


def split_keeping_spaces(text: Text) -> Column:
    """Split on spaces, keeping the surrounding spaces on each chunk.

    Every tokenizer in this module produces the same tokens for the chunks as for the whole text.
    """
    without_separator = F.replace(text, F.lit("\f"), F.lit(" "))
    return F.split(F.replace(without_separator, F.lit(" "), F.lit(" \f ")), "\f")


def sentences(text: Text) -> Column:
    """Split into sentences on whitespace that directly follows `.`, `!` or `?`."""
    return F.split(text, r"\s(?<=[.!?]\s)\s*")


def paragraphs(text: Text) -> Column:
    """Split into paragraphs on blank lines."""
    return F.split(text, r"\n\s*\n")


def has_content(text: Text) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return F.regexp_like(text, F.lit(r"\S"))


def to_single_line(text: Text) -> Column:
    """Replace tabs and line breaks with spaces so the text fits in a single TSV field."""
    return F.translate(text, "\t\n\r", "   ")


def fingerprint(text: Text) -> Column:
    """Compute a 128-bit digest of the text for use as a grouping or join key."""
    return F.unhex(F.md5(text))
