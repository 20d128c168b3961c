"""Parity sketches of shingle sets.

A sketch is an array of cells. Each shingle's hash selects one cell and is XORed into it, so
shingles shared by two sets cancel out, and the number of differing cells is at most the size of
the sets' symmetric difference. By the pigeonhole principle, two sets that differ in at most `d`
shingles match in at least one of any `d + 1` cells. Sketch width depends on the size band, so
sketches are only comparable within a band.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstream.llm.arrays import distinct, run_starts, splitmix64
from tillstream.llm.words import ngram_hashes, split_on_whitespace

# Band `b` holds sets of up to 4**b shingles. Its sketches have 4**b * 2**resolution cells,
# of which only the occupied ones are stored.
COARSE, FINE = -1, 10
_MIN_BAND = 3


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if the Jaccard similarity of their shingle sets is at least `percent`."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"Expected at least one word and 1 to 100 percent, got {self}"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text shorter than `shingle_words` yields one shingle, or none if it has no words.
        """
        words = split_on_whitespace(texts)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.shingle_words)
        return [
            (
                distinct(shingles[start : end - self.shingle_words + 1])
                if end - start >= self.shingle_words
                else ngram_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def reach(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> range:
        """Return the size bands of a set of this size and of any larger set it could match.

        All of them are needed because a pair is compared in the band of its larger set.
        """
        return (
            range(_size_band(size), _size_band(size + self.reach(size)) + 1)
            if size
            else range(0)
        )


def _size_band(size: int) -> int:
    return max(((size - 1).bit_length() + 1) // 2, _MIN_BAND)


def cell_starts(shingles: np.ndarray, band: int, resolution: int) -> np.ndarray:
    """Return each occupied cell's start index in `shingles`. A hash's top bits select its cell."""
    return run_starts(shingles >> (64 - 2 * band - resolution))


def occupied_cell_keys(shingles: np.ndarray, band: int, resolution: int) -> np.ndarray:
    """Return a key for each occupied cell, hashed from its value and the band."""
    cell_values = np.bitwise_xor.reduceat(
        shingles, cell_starts(shingles, band, resolution)
    )
    return splitmix64(cell_values + np.uint64(band))


def parity_bits(shingles: np.ndarray, band: int) -> np.ndarray:
    """Build a sketch of one-bit cells, packed into 64-bit words."""
    index_bits = 2 * band + 1
    counts = np.bincount(
        (shingles >> (64 - index_bits)).astype(np.int64), minlength=1 << index_bits
    )
    return np.packbits(counts & 1).view(np.uint64)
