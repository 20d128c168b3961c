"""The first stage of the Jaccard join: pruning documents that cannot have a match.

A set cannot match if it has more unshared sketch cells than the maximum allowed set difference.
This prunes most documents, at the cost of one shuffle of coarse cells packed into arrays.
Every approximation errs toward counting a cell as shared, so there are no false negatives.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    to_hash_list_array,
    to_list_array,
    chunk_batches,
    run_starts,
    splitmix64,
)
from tillstream.llm.frames import (
    broadcast_if_small,
    doc_id,
    doc_key,
    store,
    text_or_empty,
)
from tillstream.llm.parity_sketch import (
    COARSE,
    SimilaritySettings,
    cell_starts,
    occupied_cell_keys,
)
from tillstream.plans.parallel import shuffle_partition_count

_TEXT_BYTES_PER_BUCKET = 8 << 20
_TEXT_BYTES_PER_PACK = 4 << 20
_PACKED_SCHEMA = "bucket bigint, values array<int>, owners array<bigint>"
_SCREENED_SCHEMA = (
    "key struct<doc_id: bigint, digest: bigint>, size bigint, fingerprint binary, "
    "shingles array<bigint>"
)


def screen_candidates(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return one row per document with its `key` and the `size` of its shingle set.

    Candidates for a match also get their `shingles` and a `fingerprint` that is equal for
    identical sets. The fingerprint is null for all other documents.
    """
    texts = docs.select(
        doc_key().alias("key"),
        F.coalesce(doc_id(), F.lit(0)).alias("owner"),
        text_or_empty(),
    )
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        text_bytes // _TEXT_BYTES_PER_BUCKET, shuffle_partition_count(docs.sparkSession)
    )
    shared_counts = store(
        texts.select("owner", "text")
        .mapInArrow(partial(_pack_cells, similarity, num_buckets), _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda cells: _count_shared_cells(cells, num_buckets), _PACKED_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_sum_by_owner, "owner bigint, shared bigint")
    )
    texts_with_counts = texts.join(broadcast_if_small(shared_counts), "owner", "left")
    return store(
        texts_with_counts.mapInArrow(
            partial(_prune_non_candidates, similarity), _SCREENED_SCHEMA
        )
    )


def _pack_cells(
    similarity: SimilaritySettings, num_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _TEXT_BYTES_PER_PACK):
        sketches = [
            (owner, occupied_cell_keys(shingles, band, COARSE))
            for owner, shingles in zip(
                chunk["owner"].to_pylist(), similarity.shingle_sets(chunk["text"])
            )
            for band in similarity.bands(len(shingles))
        ]
        if not sketches:
            continue
        owners, cells = zip(*sketches)
        owners = np.repeat(owners, [len(sketch) for sketch in cells])
        cells, owners = _sort_by_key(np.concatenate(cells), owners)
        # Two occurrences prove that a cell is shared. Re-key the rest by owner id, where they match
        # that owner's other re-keyed cells, so that a frequent cell does not skew one bucket.
        excess_indices = 2 + np.flatnonzero(cells[2:] == cells[:-2])
        cells[excess_indices] = splitmix64(owners[excess_indices].view(np.uint64))
        yield _pack_buckets(cells, cells.astype(np.int32), owners, num_buckets)


def _sort_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], values[order]


def _pack_buckets(
    hashes: np.ndarray, values: np.ndarray, owners: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Partition by hash and return one row per non-empty bucket with its values and owners."""
    bucket, order = _sort_by_key(
        (hashes >> 32) * np.uint64(num_buckets) >> 32, np.arange(len(hashes))
    )
    starts = run_starts(bucket)
    offsets = np.append(starts, len(bucket))
    return pa.record_batch(
        {
            "bucket": bucket[starts].astype(np.int64),
            "values": to_list_array(values[order], offsets),
            "owners": to_list_array(owners[order], offsets),
        }
    )


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    return [
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("values", "owners")
    ]


def _count_shared_cells(bucket: pa.Table, num_buckets: int) -> pa.Table:
    """Count each owner's shared cells in a bucket, and re-bucket the counts by owner."""
    cells, owners = _sort_by_key(*_unpack_bucket(bucket))
    is_duplicate = cells[1:] == cells[:-1]
    is_shared = np.append(is_duplicate, False) | np.append(False, is_duplicate)
    owners, counts = np.unique(owners[is_shared], return_counts=True)
    hashes = splitmix64(owners.view(np.uint64))
    return pa.table(_pack_buckets(hashes, counts.astype(np.int32), owners, num_buckets))


def _sum_by_owner(bucket: pa.Table) -> pa.Table:
    owners, counts = _sort_by_key(*reversed(_unpack_bucket(bucket)))
    starts = run_starts(owners)
    return pa.table(
        {"owner": owners[starts], "shared": np.add.reduceat(counts, starts, dtype=int)}
    )


def _prune_non_candidates(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        shingle_sets = similarity.shingle_sets(chunk["text"])
        # Add one, because an owner's only re-keyed cell matches nothing and goes uncounted.
        shared_counts = chunk["shared"].fill_null(0).to_numpy() + 1
        candidate_sets = [
            shingles if _is_candidate(similarity, shingles, count) else shingles[:0]
            for shingles, count in zip(shingle_sets, shared_counts)
        ]
        fingerprints = [
            (
                hashlib.blake2b(shingles, digest_size=16).digest()
                if len(shingles)
                else None
            )
            for shingles in candidate_sets
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "size": [len(shingles) for shingles in shingle_sets],
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shingles": to_hash_list_array(candidate_sets),
            }
        )


def _is_candidate(
    similarity: SimilaritySettings, shingles: np.ndarray, shared_cells: int
) -> bool:
    return any(
        len(cell_starts(shingles, band, COARSE)) - shared_cells
        <= similarity.reach(len(shingles))
        for band in similarity.bands(len(shingles))
    )
