"""Approximate maximum inner product search with an inverted multi-index.

Each query probes cells in order of distance until it reaches its candidate budget, and candidates
are reranked by exact inner product. Entries are stored in evenly sized blocks, and a large cell
spans several, so that a task never holds more than one block and a bounded number of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    run_starts,
    splitmix64,
    concat_ranges,
)
from tillstream.llm.frames import (
    broadcast_if_small,
    sample_by_hash,
    broadcast_model,
    store,
)
from tillstream.llm.quantizer import Quantizer
from tillstream.plans.parallel import shuffle_partition_count
from tillstream.plans.ranking import top_k_per_group

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_TASK = 512
_ENTRIES_PER_CELL = 8
# Well above the rounding error of an inner product, relative to the product of the vector norms.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Centroids are fitted on a hash-based sample of at most `max_sample` vectors, but all vectors are
    indexed. The search budget is the smallest at which a sample of `trial_queries` queries reaches
    `recall`, measured against brute-force search over all entries.
    """

    max_centroids: int = 256
    max_sample: int = 20_000
    block_size: int = 8192
    trial_queries: int = 128
    recall: float = 0.95


@dataclass(frozen=True)
class _IndexLayout:
    """A contiguous layout of the index cells, split into fixed-size blocks."""

    quantizer: Quantizer
    sizes: np.ndarray
    block_size: int

    def blocks_of(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each entry's block, using a hash of its id as its offset within the cell."""
        offsets = (splitmix64(ids.view(np.uint64)) >> 1).view(np.int64) % self.sizes[
            cells
        ]
        return (self._starts[cells] + offsets) // self.block_size

    def visit(self, query: np.ndarray, budget: float) -> np.ndarray:
        """Return the nearest non-empty cells, stopping once they contain `budget` entries."""
        cells, sizes = [], self._size_list
        for cell in self.quantizer.traverse(query):
            if sizes[cell]:
                cells.append(cell)
                budget -= sizes[cell]
                if budget <= 0:
                    break
        return np.array(cells)

    def by_block(self, cells: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return the blocks that `cells` span, and the cells grouped by block."""
        cells = np.sort(cells)
        first_blocks = self._starts[cells] // self.block_size
        block_counts = (
            (self._starts[cells + 1] - 1) // self.block_size - first_blocks + 1
        )
        blocks = concat_ranges(first_blocks, block_counts)
        cells = np.repeat(cells, block_counts).astype(np.int32)
        starts = run_starts(blocks)
        return blocks[starts], to_list_array(cells, np.append(starts, len(cells)))

    @cached_property
    def _starts(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)

    @cached_property
    def _size_list(self) -> list[int]:
        return self.sizes.tolist()


class MultiIndex:
    """A vector index over rows with `vec_id` and `embedding`.

    Entries and queries are ignored if their id is null, or if their vector is null, is all zeros,
    has a null or non-finite component, or differs from the most common dimension. Rows are
    deduplicated by id, keeping the lexicographically smallest vector.
    """

    def __init__(self, vectors: DataFrame, settings: IndexSettings = IndexSettings()):
        self._spark = vectors.sparkSession
        self._settings = settings
        vectors = store(_filter_valid_vectors(vectors))
        dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        self._length, self._size = dim_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        if self._size:
            self._build(vectors.filter(F.size("vector") == self._length))

    def search(
        self, queries: DataFrame, k: int, budget: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top `k` matches (all, if fewer), excluding its own id.

        Rows have `query_id`, a 1-based `rank`, `vec_id` and the double-precision inner product as
        `score`. Ties go to the smaller id. Pass `budget` to override the calibrated number of
        candidates per query.
        """
        if not self._size:
            return _top_k_matches(self._spark.createDataFrame([], _MATCH_SCHEMA), k)
        queries = self._prepared(queries)
        budget = max(budget or self._measured_budget(queries, k), k + 1)
        num_partitions = shuffle_partition_count(self._spark)
        probes = store(
            queries.repartition(num_partitions, "vec_id").mapInArrow(
                partial(_probe, self._layout, budget),
                "vec_id bigint, vector array<double>, block bigint, cells array<int>",
            )
        )
        salt_counts = F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("lanes")
        salt_counts = broadcast_if_small(
            store(probes.groupBy("block").agg(salt_counts))
        )
        salted_probes = probes.join(salt_counts, "block").withColumn(
            "lane", F.pmod(F.hash("vec_id"), "lanes")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        salted_entries = self._entries.join(salt_counts, "block").withColumn(
            "lane", all_salts
        )
        salted_probes, salted_entries = (
            df.drop("lanes")
            .repartition(num_partitions, "block", "lane")
            .groupBy("block", "lane")
            for df in (salted_probes, salted_entries)
        )
        matches = salted_probes.cogroup(salted_entries).applyInArrow(
            lambda a, b: _rerank(a, b, k), _MATCH_SCHEMA
        )
        return _top_k_matches(matches, k)

    def _build(self, vectors: DataFrame) -> None:
        settings = self._settings
        sample = sample_by_hash(
            vectors, settings.max_sample, F.xxhash64("vec_id")
        ).toArrow()
        num_centroids = min(
            math.isqrt(self._size // _ENTRIES_PER_CELL) + 1, settings.max_centroids
        )
        quantizer = Quantizer.fit(_to_vector_matrix(sample), num_centroids)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "cell", pa.array(quantizer.assign(_to_vector_matrix(batch)))
                )

        def assign_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = batch["cell"].to_numpy()
                ids = batch["vec_id"].to_numpy()
                yield batch.append_column(
                    "block", pa.array(layout.value.blocks_of(cells, ids))
                )

        schema = "vec_id bigint, vector array<double>, cell bigint"
        self._assigned = store(vectors.mapInArrow(assign_cells, schema))
        cell_counts = self._assigned.groupBy("cell").count().toArrow()
        sizes = np.zeros(quantizer.cells, np.int64)
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        self._layout = layout = broadcast_model(
            self._spark, _IndexLayout(quantizer, sizes, settings.block_size)
        )
        self._entries = self._assigned.mapInArrow(
            assign_blocks, f"{schema}, block bigint"
        )

    def _prepared(self, queries: DataFrame) -> DataFrame:
        return store(
            _filter_valid_vectors(queries).filter(F.size("vector") == self._length)
        )

    def _measured_budget(self, queries: DataFrame, k: int) -> int:
        """Return the candidate budget at which the sampled queries reach the target recall."""
        sample_queries = sample_by_hash(
            queries, self._settings.trial_queries, F.xxhash64("vec_id")
        ).toArrow()
        if not len(sample_queries):
            return 0

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = _to_vector_matrix(sample_queries) @ _to_vector_matrix(batch).T
                yield from _top_entries(sample_queries, batch, scores, k).to_batches()

        ground_truth = _top_k_matches(
            self._assigned.mapInArrow(brute_force_search, _MATCH_SCHEMA), k
        )
        ground_truth = self._assigned.join(F.broadcast(ground_truth), "vec_id").select(
            "query_id", "cell"
        )
        query_ids, cells = (
            column.to_numpy() for column in ground_truth.toArrow().columns
        )
        layout, required_budgets = self._layout.value, [1]
        for query_id, query in zip(
            sample_queries["vec_id"].to_numpy(), _to_vector_matrix(sample_queries)
        ):
            probe_order = layout.visit(query, math.inf)
            scanned_before = np.zeros_like(layout.sizes)
            scanned_before[probe_order] = sizes_to_offsets(layout.sizes[probe_order])[
                :-1
            ]
            required_budgets.extend(scanned_before[cells[query_ids == query_id]] + 1)
        return int(
            np.quantile(required_budgets, self._settings.recall, method="higher")
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        df.filter(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def _probe(
    layout: Broadcast, budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, query in enumerate(_to_vector_matrix(batch)):
            blocks, cells = layout.value.by_block(layout.value.visit(query, budget))
            query_copies = batch.take(np.full(len(blocks), row))
            yield query_copies.append_column("block", pa.array(blocks)).append_column(
                "cells", cells
            )


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Score each cell's entries against only the queries that probe that cell."""
    scores = np.full((len(probes), len(entries)), np.nan)
    if not scores.size:
        return _build_match_table([], [], [])
    entries = entries.sort_by("cell")
    queries = _to_vector_matrix(probes)
    vectors = _to_vector_matrix(entries)
    cells = entries["cell"].to_numpy()
    cell_lists = probes["cells"].combine_chunks()
    probed_cells = cell_lists.flatten().to_numpy()
    probe_rows = cell_lists.value_parent_indices().to_numpy()
    order = np.argsort(probed_cells)
    probed_cells = probed_cells[order].astype(np.int64)
    probe_rows = probe_rows[order]
    for start, end in pairwise([*run_starts(cells), len(cells)]):
        query_rows = probe_rows[
            slice(*probed_cells.searchsorted([cells[start], cells[start] + 1]))
        ]
        scores[query_rows, start:end] = queries[query_rows] @ vectors[start:end].T
    return _top_entries(probes, entries, scores, k)


def _top_entries(
    queries: pa.Table, entries: pa.Table | pa.RecordBatch, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the top `k` scored entries for each query.

    Matrix multiplication can round identical vectors differently, so the top candidates are
    rescored with a fixed summation order. This makes duplicate vectors tie exactly.
    """
    vectors = _to_vector_matrix(entries)
    ids = entries["vec_id"].to_numpy()
    tolerance = _ROUNDING_TOLERANCE * np.linalg.norm(vectors, axis=1).max()
    query_ids, match_ids, match_scores = [], [], []
    for query_id, query, query_scores in zip(
        queries["vec_id"].to_pylist(), _to_vector_matrix(queries), scores
    ):
        candidates = np.flatnonzero(~np.isnan(query_scores) & (ids != query_id))
        if len(candidates) > k:
            cutoff = np.partition(query_scores[candidates], -k)[
                -k
            ] - tolerance * np.linalg.norm(query)
            candidates = candidates[query_scores[candidates] >= cutoff]
        exact_scores = (vectors[candidates] * query).sum(axis=1)
        top_indices = np.lexsort((ids[candidates], -exact_scores))[:k]
        query_ids += [query_id] * len(top_indices)
        match_ids += ids[candidates[top_indices]].tolist()
        match_scores += exact_scores[top_indices].tolist()
    return _build_match_table(query_ids, match_ids, match_scores)


def _build_match_table(
    query_ids: list[int], vec_ids: list[int], scores: list[float]
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.table([query_ids, vec_ids, scores], schema=schema)
