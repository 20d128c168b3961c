"""Skew-resistant window operations: lag, lead and running aggregates.

A plain window sends every row of a key to one task, which fails when a crawler or a best seller
accounts for a third of the data. Here the caller splits each key's history into blocks, usually
hours. Windows run within blocks, and only one or two rows per block are needed to combine them.

`block_id` must be an integer that is non-decreasing in the sort order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column
from tillstream.functions.measures import coalesce_zero

RunningMeasure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

_COMBINE = {
    F.sum: lambda prefix, current: coalesce_zero(prefix) + coalesce_zero(current),
    F.min: F.least,
    F.max: F.greatest,
}


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_id: Column,
    *fields: str,
) -> DataFrame:
    """Add `previous`, a struct of `fields` from the key's preceding row (null for the first)."""
    return _with_neighbour(
        df, keys, [F.asc(name) for name in order_by], block_id, fields, "previous"
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_id: Column,
    *fields: str,
) -> DataFrame:
    """Add `next`, a struct of `fields` from the key's following row (null for the last)."""
    return _with_neighbour(
        df, keys, [F.desc(name) for name in order_by], -block_id, fields, "next"
    )


def _repartition_by_block(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key and block, since a window would otherwise reuse key-only partitioning."""
    return df.repartition(*keys, "_block")


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    block_id: Column,
    fields: Sequence[str],
    output_col: str,
) -> DataFrame:
    payload = F.struct(*fields)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    lagged = _repartition_by_block(df.withColumn("_block", block_id), keys).withColumns(
        {
            output_col: F.lag(payload).over(block_window),
            "_continues": F.lead(F.lit(True)).over(block_window),
        }
    )
    # The first and last rows of a key's blocks share a partition; interior rows stay per block.
    has_neighbour = F.col(output_col).isNotNull()
    interior_block = F.when(has_neighbour & F.col("_continues"), F.col("_block"))
    boundary_window = Window.partitionBy(*keys, interior_block).orderBy(
        "_block", has_neighbour
    )
    result = lagged.withColumn(
        output_col, F.coalesce(output_col, F.lag(payload).over(boundary_window))
    )
    return result.drop("_block", "_continues")


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block_id: Column,
    measures: Mapping[str, RunningMeasure],
    strictly_before: bool = False,
) -> DataFrame:
    """Add running sums, minima or maxima per key, ordered by the integer column `order_col`.

    `measures` maps each new column to `(F.sum | F.min | F.max, value)`. The frame covers rows up to
    and including the current `order_col` value, or only smaller values if `strictly_before`. Sums
    over an empty frame are 0. Keys must not be null, and `df` is read twice.
    """
    with_block = df.withColumn("_block", block_id)
    block_keys = [*keys, "_block"]

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_block = with_block.groupBy(*block_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items())
    )
    prefix_aggs = per_block.select(
        *block_keys,
        *(
            agg_fn(name).over(preceding_blocks).alias(f"_{name}")
            for name, (agg_fn, _) in measures.items()
        ),
    )

    frame_end = -1 if strictly_before else Window.currentRow
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, frame_end)
    )
    running_cols = {
        name: _COMBINE[agg_fn](F.col(f"_{name}"), agg_fn(value).over(block_window))
        for name, (agg_fn, value) in measures.items()
    }
    joined = _repartition_by_block(with_block, keys).join(prefix_aggs, block_keys)
    return joined.withColumns(running_cols).select(*df.columns, *measures)


def explode_to_later_periods(
    df: DataFrame, period: ColumnOrName, horizon: int
) -> DataFrame:
    """Replicate each row to its own period and the next `horizon` periods.

    Adds `target`, the period a copy is assigned to, and `age`, its offset from the original period.
    Grouping by `target` then gives moving aggregates without sorting the series in one task.
    `period` is a date or a period number.
    """
    exploded = df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    return exploded.withColumn("target", as_column(period) + F.col("age"))
