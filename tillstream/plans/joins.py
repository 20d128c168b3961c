"""Skew-resistant joins that spread hot keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column
from tillstream.plans.parallel import shuffle_partition_count

TILE_SIZE = 256


def skew_safe_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join `skewed_df`, which may have hot keys, to a lookup table with few rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle. A table that was
    just aggregated by the join keys does not, so the lookup side is rebalanced first.
    """
    return skewed_df.join(lookup_df.hint("rebalance"), keys, how)


def tile_count(group_size: ColumnOrName, tile_size: int = TILE_SIZE) -> Column:
    """Return `tiles`, the number of tiles needed for a group of the given size."""
    return F.ceil(as_column(group_size) / tile_size).cast("int").alias("tiles")


def join_in_tiles(
    a: DataFrame, b: DataFrame, group_keys: Sequence[str], member_col: str
) -> DataFrame:
    """Join two DataFrames on `group_keys` with two-sided salting, aliased as `a` and `b`.

    Both must include the group's `tiles` count. Members are hashed into that many tiles, and each
    pair of tiles is a separate join key. A typical group has one tile and is not replicated.
    """
    join_keys = [*group_keys, "_tile_a", "_tile_b"]
    # The join fans out, so AQE must not coalesce its partitions based on input size.
    num_partitions = shuffle_partition_count(a.sparkSession)

    def assign_tiles(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        return (
            df.withColumn(hashed_col, F.pmod(F.hash(member_col), F.col("tiles")))
            .withColumn(
                exploded_col, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
            )
            .repartition(num_partitions, *join_keys)
        )

    left = assign_tiles(a, "_tile_a", "_tile_b")
    right = assign_tiles(b, "_tile_b", "_tile_a")
    return left.alias("a").join(right.alias("b").hint("merge"), join_keys)
