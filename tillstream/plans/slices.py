"""Grouping by high-cardinality keys with bounded task size.

A plain aggregation starts with a partial aggregation of each input split. If keys are nearly
unique, a task holds its whole split uncompressed, at many times the file size. Here rows are first
hash-partitioned by key into slices, whose number grows with the input. Hot keys are not
repartitioned, since they do benefit from partial aggregation and would overload a slice.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.measures import total
from tillstream.plans.parallel import shuffle_partition_count

SLICE = "_slice"
ROWS_PER_TASK = 400_000

Step = Callable[[DataFrame], DataFrame]

_SAMPLES_PER_SLICE = 200
# A key is hot if it would fill about a tenth of a slice.
_HOT_KEY_SAMPLE_THRESHOLD = 20


def task_count(spark: SparkSession, rows: float) -> int:
    """Return a task count that keeps the cluster busy, with at most `ROWS_PER_TASK` rows each."""
    return max(shuffle_partition_count(spark), math.ceil(rows / ROWS_PER_TASK))


def apply_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Step,
    in_place: Step | None = None,
    growth: int = 1,
) -> DataFrame:
    """Apply a per-key `transform` that holds `growth` intermediate rows per input row.

    The transform receives the `SLICE` column; groupings and windows that include it avoid a
    shuffle. Hot keys, small inputs and streams are not repartitioned, and use `in_place` if given.
    Sampling only determines which path a key takes, so it does not affect the result.
    `rows` is read up to three times.
    """

    def apply_unsliced(df: DataFrame) -> DataFrame:
        return (in_place or transform)(df.withColumn(SLICE, F.lit(0))).drop(SLICE)

    if rows.isStreaming:
        return apply_unsliced(rows)
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_SLICE * growth / ROWS_PER_TASK)
    sample_counts = rows.sample(fraction, seed=0).groupBy(key_hash.alias("key")).count()
    hot_key = F.when(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD, F.col("key"))
    sample_size, hot_keys = sample_counts.agg(
        total("count"), F.collect_list(hot_key)
    ).first()
    if (estimated_rows := sample_size / fraction * growth) <= ROWS_PER_TASK:
        return apply_unsliced(rows)

    num_tasks = task_count(rows.sparkSession, estimated_rows)
    non_skewed = rows.filter(~key_hash.isin(hot_keys)).withColumn(
        SLICE, F.pmod(key_hash, num_tasks).cast("int")
    )
    result = transform(non_skewed.repartitionById(num_tasks, SLICE)).drop(SLICE)
    return (
        result.unionByName(apply_unsliced(rows.filter(key_hash.isin(hot_keys))))
        if hot_keys
        else result
    )


def aggregate_in_slices(
    rows: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Compute `rows.groupBy(*keys).agg(*measures)` with bounded task size."""
    return apply_in_slices(
        rows, keys, lambda df: df.groupBy(SLICE, *keys).agg(*measures)
    )
