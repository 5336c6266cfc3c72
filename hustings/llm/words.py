"""Word counting and n-gram hashing, with words delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# This pattern excludes exactly the characters that `bytes.split()` splits on.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# 2**64 divided by the golden ratio, rounded to an odd number.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column | str) -> Column:
    """Return the word count as a bigint, or 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a fixed, bijective bit-mixing function to unsigned 64-bit values."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed


def _doubling_steps(width: int) -> list[int]:
    """Return the offsets that grow a window from one element to `width` by repeated doubling."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` unsigned 64-bit values."""
    for step in _doubling_steps(width):
        values = mix_bits(values[:-step]) + values[step:]
    return values


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `width` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort half-open spans of word positions and merge overlapping or adjacent ones."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged
