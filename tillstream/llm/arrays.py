"""NumPy and Arrow helpers for the ragged data that tasks work on."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers: the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the given sizes, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For runs of these sizes laid end to end, the run that each element is in."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return np.flatnonzero(differs)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow column of lists, cut from flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_hash_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    """An `array<bigint>` column from one array of 64-bit hashes per row."""
    flat = np.concatenate([np.empty(0, np.uint64), *rows])
    return to_list_array(
        flat.view(np.int64), sizes_to_offsets([len(row) for row in rows])
    )


def to_numpy_rows(lists: pa.ListArray) -> list[np.ndarray]:
    """One array per row of an Arrow column of number lists."""
    values = lists.values.to_numpy(zero_copy_only=False)
    return [
        values[start:end] for start, end in pairwise(lists.offsets.to_numpy().tolist())
    ]


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, to about `size` bytes of `text`. That bounds a task's memory."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        cuts = run_starts(sizes_to_offsets(lengths)[:-1] // size)
        for start, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, end - start)
