"""An exact Jaccard similarity join on word shingles, using parity sketches.

1. Coarse sketches filter out documents that cannot match, and identical sets are deduplicated.
2. Prefix filtering assigns each remaining set to the buckets of its rarest fine cells: enough to
   find every match, by the pigeonhole principle. Boilerplate is frequent, so it is rarely selected.
3. Candidate pairs are filtered by the Hamming distance of their bit sketches, then verified exactly.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_hash_list_array, to_numpy_rows
from tillstream.llm.frames import (
    doc_key,
    semi_join_documents,
    unique_column_name,
    store,
    anti_join_documents,
)
from tillstream.llm.jaccard_screen import screen_candidates
from tillstream.llm.parity_sketch import (
    FINE,
    SimilaritySettings,
    occupied_cell_keys,
    parity_bits,
)
from tillstream.plans.components import connected_components
from tillstream.plans.joins import join_in_tiles, skew_safe_join, tile_count

_SETS_PER_BATCH = 256
# Run another leader round while the average pending comparisons per member exceed this limit.
_MAX_PENDING_PER_MEMBER = 64
_MAX_LEADERS = 4
_CANDIDATE_CONDITION = (
    "a.component != b.component and a.offer >= b.needs and b.offer >= a.needs"
)
_SKETCH_SCHEMA = "set_id bigint, size bigint, band bigint, extra bigint, bits array<bigint>, cells array<bigint>"


class JaccardJoin:
    """A self-join that matches documents by the Jaccard similarity of their shingle sets.

    Null texts and texts without words have an empty set and never match. The threshold is
    inclusive. Duplicate rows match each other like any other identical texts.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
    ):
        self._percent = similarity.percent
        self._documents = screen_candidates(docs, similarity)
        self._sets = store(
            self._documents.filter(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint", "size")
            .agg(
                F.min(_doc_sort_key()).alias("first"),
                F.first("shingles").alias("shingles"),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        shingles = self._sets.select("set_id", "shingles")
        self._sketches = store(
            shingles.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
        )
        self._members = store(self._bucket_members())

    def components(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and `component_id` (smallest connected ID).

        `is_first` marks the component's representative, and `key` is the row's `doc_key()`.
        A null ID is used only if the component has no other ID.
        """
        sets = _with_component(
            self._sets.select("set_id", "fingerprint", "first"), self._forest()
        )
        representatives = sets.groupBy("component").agg(F.min("first").alias("first"))
        sets = skew_safe_join(sets.drop("first"), representatives, "component")
        return self._per_document(sets, "component_id")

    def membership(self) -> DataFrame:
        """Like `components`, but return the smallest ID with an identical set as `class_id`."""
        return self._per_document(self._sets, "class_id")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of `membership` classes: `class_a`, `class_b` and `jaccard`.

        Output is quadratic in the near-duplicates of a text. `components` avoids listing all pairs.
        """
        members = self._members.withColumn("component", F.col("set_id"))
        edges = self._verified(self._open_pairs(_get_unresolved_members(members)))
        a = F.col("a.first.key.doc_id")
        b = F.col("b.first.key.doc_id")
        endpoints = F.least(a, b).alias("class_a"), F.greatest(a, b).alias("class_b")
        return edges.select(*endpoints, "jaccard")

    def _per_document(self, sets: DataFrame, group_id_col: str) -> DataFrame:
        documents = self._documents.drop("shingles")
        singletons = documents.filter(F.col("fingerprint").isNull()).withColumn(
            "first", _doc_sort_key()
        )
        grouped = documents.join(sets.select("fingerprint", "first"), "fingerprint")
        return singletons.unionByName(grouped).select(
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            F.col("first.key.doc_id").alias(group_id_col),
            (F.col("first.key") == F.col("key")).alias("is_first"),
            "key",
        )

    def _bucket_members(self) -> DataFrame:
        """Return each set's rarest shared cells, with the bounds used for positional filtering.

        Two sets differ in every cell ranked before their rarest common cell. Each such cell holds
        a shingle that the other set lacks, unless either set has collisions (`extra`) in that cell.
        This bounds the intersection: a match requires each set's `offer` to reach the other's `needs`.
        """
        size = F.col("size")
        collisions = F.col("extra")
        percent = self._percent
        cells = self._sketches.withColumn("cell", F.explode("cells"))
        cell_counts = (
            cells.groupBy("cell")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        by_frequency_desc = Window.partitionBy("set_id", "band").orderBy(
            F.desc("holders"), "cell"
        )
        preceding_cells = size - collisions - F.col("cells_left")
        return (
            skew_safe_join(cells, cell_counts, "cell")
            .withColumn("cells_left", F.row_number().over(by_frequency_desc))
            .filter(percent * preceding_cells <= (100 - percent) * size)
            .select(
                "cell",
                "band",
                "set_id",
                (
                    (100 + percent) * (size - preceding_cells + collisions)
                    - percent * size
                ).alias("offer"),
                (percent * size - (100 + percent) * collisions).alias("needs"),
            )
        )

    def _forest(self) -> DataFrame:
        """Find each matched set's component without comparing sets already known to be connected.

        Comparing every member with its bucket's leader connects a group of near-duplicates in linear
        time. Only members that remain in different components are then compared pairwise.
        """
        members = self._members.withColumn("component", F.col("set_id"))
        forest = None
        for _ in range(_MAX_LEADERS):
            leader_pairs = store(_pair_with_leaders(members))
            forest = self._merged(forest, leader_pairs.filter(_CANDIDATE_CONDITION))
            members = store(
                _get_unresolved_members(
                    _with_component(leader_pairs.select("a.*"), forest)
                )
            )
            pending_comparisons = F.when(F.col("outsider"), F.col("members")).otherwise(
                0
            )
            pending_per_member = members.agg(F.avg(pending_comparisons)).first()[0]
            if pending_per_member is None:
                return forest
            if pending_per_member <= _MAX_PENDING_PER_MEMBER:
                break
        return self._merged(forest, self._open_pairs(members))

    def _merged(self, forest: DataFrame | None, candidates: DataFrame) -> DataFrame:
        # Materialize to avoid skew: grouping right after the join keeps a leader's pairs in one task.
        edges = store(self._verified(candidates).select("node", "parent"))
        return connected_components(
            edges if forest is None else edges.unionByName(forest)
        )

    def _open_pairs(self, members: DataFrame) -> DataFrame:
        """Return cross-component candidates. One side is always outside the bucket's largest component."""
        pairs = join_in_tiles(members.filter("outsider"), members, ["cell"], "set_id")
        return pairs.filter("not b.outsider or a.set_id < b.set_id").filter(
            _CANDIDATE_CONDITION
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        endpoints = F.col("a.set_id"), F.col("b.set_id")
        pairs = candidates.groupBy(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        ).agg(F.max("a.band").alias("band"))
        total_size = F.col("a.size") + F.col("b.size")
        xor_counts = F.zip_with(
            "a.bits", "b.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))
        )
        hamming = F.aggregate(xor_counts, F.lit(0).cast("long"), lambda acc, x: acc + x)
        filtered_pairs = _with_endpoint_columns(
            pairs, self._sketches, ["band"], "size", "bits"
        ).filter((100 + self._percent) * hamming <= (100 - self._percent) * total_size)
        intersection_size = F.size(F.array_intersect("a.shingles", "b.shingles")).cast(
            "long"
        )
        return (
            _with_endpoint_columns(
                filtered_pairs.select("node", "parent"),
                self._sets,
                [],
                "size",
                "first",
                "shingles",
            )
            .withColumn("common", intersection_size)
            .filter(
                (100 + self._percent) * F.col("common") >= self._percent * total_size
            )
            .withColumn("jaccard", F.col("common") / (total_size - F.col("common")))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the smallest ID in each component, preserving all input columns.

    Texts without words never match, so they are all kept, but duplicate rows are kept only once.
    """
    components = JaccardJoin(docs, similarity).components()
    duplicate_keys = store(
        components.groupBy("key", "is_first").count().filter("count > 1 or !is_first")
    )
    unique_docs = anti_join_documents(docs, duplicate_keys)
    repeated_representatives = duplicate_keys.filter("is_first")
    if repeated_representatives.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "key")
    deduplicated = (
        semi_join_documents(docs, repeated_representatives)
        .withColumn(key_col, doc_key())
        .dropDuplicates([key_col])
    )
    return unique_docs.union(deduplicated.drop(key_col))


def _doc_sort_key() -> Column:
    """Return a sort key that orders documents by ID, with nulls last."""
    return F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")


def _compute_sketches(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [
            (set_id, shingles.view(np.uint64), band)
            for set_id, shingles in zip(
                batch["set_id"].to_pylist(), to_numpy_rows(batch["shingles"])
            )
            for band in similarity.bands(len(shingles))
        ]
        for start in range(0, len(sets), _SETS_PER_BATCH):
            set_ids, shingles, bands = zip(*sets[start : start + _SETS_PER_BATCH])
            collisions, cells = zip(
                *map(partial(_compute_join_cells, similarity), shingles, bands)
            )
            yield pa.record_batch(
                {
                    "set_id": list(set_ids),
                    "size": list(map(len, shingles)),
                    "band": list(bands),
                    "extra": list(collisions),
                    "bits": to_hash_list_array(list(map(parity_bits, shingles, bands))),
                    "cells": to_hash_list_array(list(cells)),
                }
            )


def _compute_join_cells(
    similarity: SimilaritySettings, shingles: np.ndarray, band: int
) -> tuple[int, np.ndarray]:
    """Return the number of cell collisions among the shingles, and the occupied cell keys.

    The empty cell's key is added if a set has so few cells that a match might share none of them.
    """
    cells = occupied_cell_keys(shingles, band, FINE)
    has_enough_cells = len(cells) > similarity.reach(len(shingles))
    return len(shingles) - len(cells), (
        cells if has_enough_cells else np.append(cells, np.uint64(band))
    )


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each member `a` with its bucket's leader `b`, which has the largest `offer - needs`.

    Members that cannot match any other member of the bucket are dropped.
    """
    slack = (F.col("offer") - F.col("needs")).alias("spare")
    member = F.struct(slack, "set_id", "offer", "needs", "band", "cell", "component")
    leaders = members.groupBy("cell").agg(
        F.max(member).alias("b"), F.min("needs").alias("least")
    )
    return (
        skew_safe_join(members.select("cell", member.alias("a")), leaders, "cell")
        .filter("a.set_id != b.set_id and a.spare + b.spare >= 0 and a.offer >= least")
        .select("a", "b")
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. `outsider` flags those not in the largest component."""
    buckets = (
        members.groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(
            F.sum("count").alias("members"),
            F.max(F.struct("count", "component")).alias("main"),
        )
        .filter("main.count < members")
    )
    is_outside_largest = (F.col("component") != F.col("main.component")).alias(
        "outsider"
    )
    return skew_safe_join(members, buckets, "cell").select(
        *members.columns, "members", is_outside_largest, tile_count("members")
    )


def _with_component(df: DataFrame, forest: DataFrame) -> DataFrame:
    joined = df.join(forest.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("component", F.coalesce("parent", "set_id")).drop("parent")


def _with_endpoint_columns(
    pairs: DataFrame, sets: DataFrame, join_keys: list[str], *columns: str
) -> DataFrame:
    """Add the `columns` of the `node` and `parent` sets as the structs `a` and `b`."""
    for endpoint, alias in (("node", "a"), ("parent", "b")):
        lookup = sets.select(
            F.col("set_id").alias(endpoint), *join_keys, F.struct(*columns).alias(alias)
        )
        pairs = pairs.join(lookup, [endpoint, *join_keys])
    return pairs
