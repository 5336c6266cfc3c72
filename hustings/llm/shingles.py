"""Word shingling, Jaccard similarity thresholds and size bands for shingle sets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from hustings.llm.words import ngram_hashes, word_hashes


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches sets of `shingle_words`-grams whose Jaccard similarity is at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold must be 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a text after ASCII lowercasing.

        A text with fewer than `shingle_words` words produces one shingle, or none if it has no
        words.
        """
        words = text.lower().split()
        if 0 < len(words) < self.shingle_words:
            return word_hashes([b" ".join(words)])
        hashes = np.sort(ngram_hashes(word_hashes(words), self.shingle_words))
        return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))

    def links(
        self, overlap: int | np.ndarray, size_sum: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference size between a set of `size` and any match."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> range:
        """Return the size bands that may contain a smaller match, ending with the set's own band."""
        return range(
            size_to_band(-(-size * self.percent // 100)), size_to_band(size) + 1
        )


def size_to_band(size: int) -> int:
    """Return the band for a set size. Band boundaries grow by a factor of sqrt(2)."""
    return (size * size).bit_length()


def band_max_size(band: int) -> int:
    """Return the largest set size in a band."""
    return math.isqrt((1 << band) - 1)
