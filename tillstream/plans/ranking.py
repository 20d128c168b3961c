"""Sorting, top-k and global ranking without single-partition sorts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column
from tillstream.functions.measures import coalesce_zero
from tillstream.plans.scratch import materialize


def highest_first(measure: str, *tie_breakers: str) -> list[Column]:
    """Return a sort order: `measure` descending, then `tie_breakers` ascending with nulls last."""
    return [F.desc(measure), *(F.asc_nulls_last(column) for column in tie_breakers)]


def sort_by_measure(df: DataFrame, measure: str, *tie_breakers: str) -> DataFrame:
    """Sort a DataFrame in `highest_first` order."""
    return df.orderBy(*highest_first(measure, *tie_breakers))


def top_k(df: DataFrame, k: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the first `k` rows in `highest_first` order. Each task keeps only its top `k`."""
    return sort_by_measure(df, measure, *tie_breakers).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `k` rows per group, with a one-based row number in the column `name`.

    Spark applies the limit both before and after the shuffle, so large groups are pruned map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)


def with_cumulative_weight(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
    **sums: Column,
) -> DataFrame:
    """Add `before`, the cumulative weight of the key's preceding rows, and `overall`, its total.

    Each entry in `sums` adds another column with that expression's total for the key.

    Rows are range-partitioned evenly, so even a very large key is spread across many tasks.
    Range boundaries are sampled, so the partitions are materialized before being read twice.
    Keys must not be null, and `order_by` must be unique within each key.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    sums = {"overall": as_column(weight), **sums}
    key_window = Window.partitionBy(*keys)
    preceding_ranges = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *range_keys,
            coalesce_zero(F.sum("overall").over(preceding_ranges)).alias("_offset"),
            *(F.sum(name).over(key_window).alias(name) for name in sums),
        )
    )
    preceding_rows = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = F.col("_offset") + coalesce_zero(F.sum(weight).over(preceding_rows))
    return partitioned.join(offsets, range_keys).select(
        *df.columns, prefix_sum.alias("before"), *sums
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `place`, the one-based row number within each key. Scales to keys of any size."""
    ranked = with_cumulative_weight(df, keys, order_by, F.lit(1))
    return ranked.select(*df.columns, (F.col("before") + 1).alias("place"))
