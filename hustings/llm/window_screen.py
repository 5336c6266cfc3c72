"""A Bloom filter over benchmark windows (word n-grams), used to find candidate spans in a text.

The filter has no false negatives and its size is bounded. As it fills up, it only passes more
false positives to the exact search.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.tasks import map_rows
from hustings.llm.words import ngram_hashes, merge_spans, mix_bits, word_hashes
from hustings.workspace import StagingSlot

NUM_PROBES = 6
BITS_PER_WINDOW = 32
# Caps the filter at 2**28 bits (32 MB).
MAX_ADDRESS_BITS = 28


def _window_keys(rows: Iterator[tuple], window_words: int) -> Iterator[tuple]:
    """For each item and probe, yield the window width and one hash key per window."""
    for (words,) in rows:
        if width := min(window_words, len(words)):
            keys = ngram_hashes(word_hashes(words), width)
            for _ in range(NUM_PROBES):
                keys = mix_bits(keys)
                yield width, keys.view(np.int64)


@dataclass(frozen=True)
class WindowBloomFilter:
    """Bloom filter over windows of the given `widths`, indexed by each key's top `address_bits`."""

    widths: tuple[int, ...]
    address_bits: int
    bits: np.ndarray

    @classmethod
    def of(cls, items: DataFrame, window_words: int) -> WindowBloomFilter:
        """Build the filter from a single-column DataFrame of each item's words, as bytes."""
        with StagingSlot(items.sparkSession) as slot:
            hash_windows = partial(_window_keys, window_words=window_words)
            keys = slot.stage(
                map_rows(items, hash_windows, "width int, keys array<long>")
            )
            widths, n_keys = keys.agg(
                F.collect_set("width"), F.sum(F.size("keys"))
            ).first()
            target_bits = max(64, (n_keys or 0) // NUM_PROBES * BITS_PER_WINDOW)
            address_bits = min(target_bits.bit_length(), MAX_ADDRESS_BITS)
            cells = (
                keys.select(F.explode("keys").alias("key"))
                .select(F.shiftrightunsigned("key", 64 - address_bits).alias("address"))
                .groupBy(F.shiftright("address", 6).alias("cell"))
                .agg(F.expr("bit_or(shiftleft(1L, int(address % 64)))").alias("bits"))
                .toArrow()
            )
        bits = np.zeros(1 << address_bits - 6, np.int64)
        bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(tuple(sorted(widths)), address_bits, bits.view(np.uint64))

    def suspect_spans(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return disjoint candidate spans of word positions; every window match lies within one."""
        hashes, spans = word_hashes(words), []
        for width in self.widths:
            keys = ngram_hashes(hashes, width)
            starts = np.arange(len(keys))
            for _ in range(NUM_PROBES):
                if not len(starts):
                    break
                keys = mix_bits(keys)
                address = keys >> 64 - self.address_bits
                is_set = (self.bits[address >> 6] >> (address & 63) & 1).astype(bool)
                keys, starts = keys[is_set], starts[is_set]
            spans += [(start, start + width) for start in starts.tolist()]
        return merge_spans(spans)
