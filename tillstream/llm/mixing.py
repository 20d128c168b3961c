"""Mixing sources to target weights with hash-based sampling.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled with
one extra copy of its lowest-hash documents. The hash threshold is found from a histogram of word
counts by hash prefix, refining only the boundary bucket. Documents are never sorted, and because
all budgets use the same hash, a smaller mix is a subset of every larger one.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import chunk_batches
from tillstream.llm.frames import (
    broadcast_if_small,
    doc_id,
    unique_column_name,
    store,
    text_or_empty,
)
from tillstream.llm.words import split_on_whitespace
from tillstream.plans.ranking import with_row_number

_HASH_BITS = 60
_BITS_PER_LEVEL = 12


class SourceMix:
    """A sampling plan with the number of copies of each document, for one or more budgets.

    `weights` has `source` and `weight`. A budget is a multiple of the total word count, allocated
    to sources by weight. Each source is capped at `max_epochs` times its word count, and any excess
    is redistributed among the others. Each source's sampled word count is within half a document of
    its target.

    Null is treated as a regular source. A source with no positive weight or no words contributes
    nothing. Duplicate rows share a hash, so they are sampled together as one long document.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budgets: Sequence[float] = (1.0,),
        max_epochs: int = 2,
        seed: int = 0,
    ):
        if not budgets or min(budgets) < 0 or max_epochs < 1:
            raise ValueError("Expected budgets of 0 or more, and at least one epoch")
        self._docs = docs
        self._budgets = budgets
        self._seed = seed
        texts = docs.select(
            doc_id(),
            _source_join_key(),
            _sampling_hash(seed).alias("lot"),
            text_or_empty(),
        )
        self._sizes = store(
            texts.mapInArrow(
                _count_words, texts.drop("text").schema.add("size", "long")
            )
        )
        sources = _join_source_weights(self._sizes, weights)
        targets = (
            _allocate_word_budget(sources, budget, max_epochs)
            for budget in set(budgets)
        )
        self._plan = _with_sampling_thresholds(
            self._sizes, reduce(DataFrame.unionByName, targets)
        )

    def ledger(self) -> DataFrame:
        """Return `size` in words, `copies` and sampled words (`taken`) per input row and `budget`.

        Each row also includes its `source` and that source's `source_size` and `target`.
        """
        copies = _copy_count(F.col("lot"), F.col("epochs"), F.col("threshold"))
        return self._sizes.join(broadcast_if_small(self._plan), "origin").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "origin.source",
            "budget",
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the mixed dataset: each row with all its columns, repeated by its copy count."""
        if budget not in self._budgets:
            raise ValueError(
                f"Expected one of the budgets {self._budgets}, got {budget}"
            )
        plan_col = unique_column_name(self._docs, "plan")
        plan = self._plan.filter(F.col("budget") == budget).select(
            F.struct("*").alias(plan_col)
        )
        source_plan = F.col(plan_col)
        copies = _copy_count(
            _sampling_hash(self._seed), source_plan.epochs, source_plan.threshold
        )
        docs_with_plan = self._docs.join(
            broadcast_if_small(plan), _source_join_key() == source_plan.origin
        )
        return docs_with_plan.withColumn(
            plan_col, F.explode(F.array_repeat(F.lit(0), copies))
        ).drop(plan_col)


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = (
        docs.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("all", F.lit(0))
    )
    ranked = with_row_number(sources, ["all"], [F.asc_nulls_last("source")])
    weight_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(cycle)), weight_index).alias("weight")
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), doc_id(), text_or_empty()), 64 - _HASH_BITS
    )


def _copy_count(sample_hash: Column, epochs: Column, threshold: Column) -> Column:
    return (epochs + (sample_hash < threshold).cast("int")).cast("int")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        word_counts = pa.array(split_on_whitespace(chunk["text"]).counts)
        yield chunk.drop_columns("text").append_column("size", word_counts)


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    valid_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.max(weight).alias("weight")
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    return store(sources.join(valid_weights, "origin", "left").fillna({"weight": 0.0}))


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute targets by raising words per unit weight until uncapped sources fill the budget."""
    max_words = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= max_words
        remaining = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            break
        words_per_weight = next_estimate
    target = F.least(words_per_weight * weight, max_words).alias("target")
    return sources.select(
        "origin", "source_size", F.lit(float(budget)).alias("budget"), target
    )


def _with_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `epochs` and the hash `threshold` below which a document gets one extra copy."""
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining = F.col("target") - epochs * F.col("source_size")
    initial_columns = {
        "epochs": epochs,
        "threshold": F.lit(0).cast("long"),
        "rest": remaining,
    }
    plan = store(targets.withColumns(initial_columns))
    for low_bits in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        if plan.filter("rest > 0").isEmpty():
            break
        refined = _refine_thresholds(doc_sizes, plan.filter("rest > 0"), low_bits)
        plan = store(plan.filter("rest <= 0").unionByName(refined))
    return plan


def _refine_thresholds(
    doc_sizes: DataFrame, plan: DataFrame, low_bits: int
) -> DataFrame:
    """Advance each threshold to the start of the bucket that exhausts its remaining words (`rest`).

    A bucket with one distinct hash is not split further. It is included if that brings the total
    closer to the target.
    """
    plan_keys = ["origin", "budget"]
    parent_bits = low_bits + _BITS_PER_LEVEL
    at_boundary = F.shiftright("lot", parent_bits) == F.shiftright(
        "threshold", parent_bits
    )
    word_count = F.col("words")
    bucket_start = F.shiftleft("bucket", low_bits)
    histogram = (
        doc_sizes.filter("size > 0")
        .join(broadcast_if_small(plan), "origin")
        .filter(at_boundary)
        .groupBy(*plan_keys, F.shiftright("lot", low_bits).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("lot").alias("low"),
            F.max("lot").alias("high"),
        )
        .withColumn(
            "before",
            F.sum(word_count).over(Window.partitionBy(plan_keys).orderBy("bucket"))
            - word_count,
        )
    )
    remaining = F.col("rest") - F.col("before")
    has_single_hash = F.col("low") == F.col("high")
    updated_columns = {
        "threshold": F.when(
            has_single_hash & (2 * remaining >= word_count), F.col("high") + 1
        ).otherwise(bucket_start),
        "rest": F.when(has_single_hash, 0.0).otherwise(remaining),
    }
    boundary_buckets = histogram.join(plan, plan_keys).filter(
        (remaining > 0) & (remaining <= word_count)
    )
    return boundary_buckets.withColumns(updated_columns).select(plan.columns)
