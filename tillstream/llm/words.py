"""Vectorized word tokenization, word hashing and n-gram hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import sizes_to_offsets, splitmix64, concat_ranges

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as spans in a UTF-8 byte buffer.

    Text `i` contains the words from `offsets[i]` (inclusive) to `offsets[i + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        acc = self.prefix_hashes(8) + self.lengths.astype(np.uint64)
        long_indices = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, n_extra_chunks)
        byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = self._read(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        chunks = splitmix64(splitmix64(chunks) + byte_offsets.astype(np.uint64))
        acc[long_indices] += np.add.reduceat(
            chunks, sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return splitmix64(acc)

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first `size` bytes (at most eight)."""
        prefixes = self._read(self.starts, np.minimum(self.lengths, size))
        return splitmix64(prefixes * _NGRAM_HASH_MULTIPLIER + np.uint64(size))

    def strings(self, indices: np.ndarray | slice = slice(None)) -> pa.StringArray:
        """Return the words at `indices` as strings (all words by default)."""
        boundaries = np.full(2 * len(self.starts) + 1, len(self.data), np.int32)
        boundaries[:-1:2], boundaries[1::2] = self.starts, self.starts + self.lengths
        buffers = pa.py_buffer(boundaries), pa.py_buffer(self.data)
        words_and_separators = pa.StringArray.from_buffers(
            len(boundaries) - 1, *buffers
        )
        return words_and_separators.take(2 * np.arange(len(self.starts))[indices])

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts on ASCII whitespace."""
    data, text_offsets = _to_byte_buffer(pc.ascii_lower(texts))
    return _words_from_mask(
        data, text_offsets, (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")
    )


def split_alphanumeric(texts: pa.Array) -> Words:
    """Split the texts into lowercase alphanumeric words, ignoring case and punctuation."""
    data, text_offsets = _to_byte_buffer(pc.utf8_lower(texts))
    word_mask = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    # U+0080 to U+00BF and U+2000 to U+203F contain the common non-ASCII spaces, quotes and dashes.
    latin1_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    word_mask[
        np.concatenate(
            [latin1_idx, latin1_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return _words_from_mask(data, text_offsets, word_mask)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an order-sensitive hash of each sequence of `n` consecutive words."""
    n_ngrams = max(len(hashes) - n + 1, 0)
    acc = hashes[:n_ngrams].copy()
    for offset in range(1, n):
        acc *= _NGRAM_HASH_MULTIPLIER
        acc += hashes[offset : offset + n_ngrams]
    return splitmix64(acc)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of space-terminated texts, padded with eight more spaces, and the text offsets."""
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    _, text_offsets, data = terminated_texts.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int32, len(terminated_texts) + 1)
    padding = np.full(8, ord(" "), np.uint8)
    return (
        np.concatenate([np.frombuffer(data, np.uint8, text_offsets[-1]), padding]),
        text_offsets,
    )


def _words_from_mask(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )
