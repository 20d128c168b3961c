"""Balanced sharding that co-locates related rows using label propagation.

The method follows Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive
Graphs" (2013). Nodes with edges start evenly distributed. In each iteration they propose a move to
the shard that holds most of their neighbours, and quotas limit the moves to what shard capacity
allows. Isolated nodes then fill the remaining capacity. Only DataFrame functions are used, and
only one number per shard is collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.frames import broadcast_if_small, unique_column_name, store
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.ranking import with_row_number, with_cumulative_weight


def shard_rows(
    df: DataFrame,
    num_shards: int,
    group: Column,
    weight: Column | None = None,
    max_iter: int = 8,
) -> DataFrame:
    """Add `shard` and `slot`, the row's zero-based position within its shard in shuffled order.

    Rows with the same non-null `group` are co-located where possible. Without `weight`, shard row
    counts differ by at most one. With it, shard weights are approximately equal; a null weight, or
    one below 1, counts as 1. Balance takes priority, so a group too large for a shard is split.
    Duplicate rows each get their own slot. The result does not depend on input partitioning.
    """
    digest_col = unique_column_name(df, "row")
    placement_col = unique_column_name(df, "placed")
    weight = F.greatest(F.lit(1), F.lit(1) if weight is None else weight).cast("long")
    digest = _row_digest(df.drop("shard", "slot"))
    nodes = store(
        df.select(digest.alias("row"), group.alias("group"), weight.alias("weight"))
        .groupBy("row", "group", "weight")
        .count()
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .select(F.struct("row", "copy").alias("node"), "group", "weight")
    )
    assignments = assign_shards(nodes, _build_star_edges(nodes), num_shards, max_iter)
    slots = with_row_number(assignments, ["shard"], _shuffle_order("slot")).select(
        F.col("node.row").alias(digest_col),
        F.struct("shard", "place").alias(placement_col),
    )
    return (
        df.withColumn(digest_col, digest)
        .dropDuplicates([digest_col])
        .join(slots, digest_col)
        .drop("shard", "slot")
        .withColumns(
            {
                "shard": F.col(placement_col).shard,
                "slot": F.col(placement_col).place - 1,
            }
        )
        .drop(digest_col, placement_col)
    )


def assign_shards(
    nodes: DataFrame, raw_edges: DataFrame, num_shards: int, max_iter: int = 8
) -> DataFrame:
    """Assign each `node` of a graph to a `shard`, keeping the number of cross-shard edges low.

    `nodes` has a unique `node` and a positive integer `weight`. `raw_edges` has the endpoints `a`
    and `b`; self-loops, duplicate edges and edges to unknown nodes are ignored.
    """
    if num_shards < 1:
        raise ValueError(f"Expected at least one shard, got {num_shards}")
    nodes = nodes.select("node", "weight")
    endpoints = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    edges = store(
        raw_edges.filter("a != b")
        .select(F.inline(endpoints))
        .toDF("node", "neighbour")
        .distinct()
    )
    endpoints = edges.select("node").distinct().withColumn("linked", F.lit(True))
    nodes = store(nodes.join(endpoints, "node", "left").fillna({"linked": False}))
    weights = dict(nodes.groupBy("linked").sum("weight").collect())
    capacity = _split_proportionally(sum(weights.values()), [1] * num_shards)

    labels = store(
        _assign_by_capacity(
            nodes.filter("linked"),
            _split_proportionally(weights.get(True, 0), [1] * num_shards),
        )
    )
    for iteration in range(max_iter):
        moves = store(_propose_moves(edges, labels))
        if moves.isEmpty():
            break
        moves = store(_drop_conflicting_moves(moves, edges, iteration))
        quotas = store(
            _compute_move_quotas(moves, _remaining_capacity(labels, capacity))
        )
        if (
            quotas.isEmpty()
            or (accepted := store(_select_moves_within_quota(moves, quotas))).isEmpty()
        ):
            break
        joined = labels.join(accepted, "node", "left")
        labels = store(
            joined.select("node", "weight", F.coalesce("wish", "shard").alias("shard"))
        )
    isolated_capacity = _split_proportionally(
        weights.get(False, 0), _remaining_capacity(labels, capacity)
    )
    return labels.unionByName(
        store(_assign_by_capacity(nodes.filter("not linked"), isolated_capacity))
    )


def _row_digest(df: DataFrame) -> Column:
    """Return a 128-bit hash that identifies a row by its content."""
    columns = [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]
    hash_inputs = [
        expr for column in columns for expr in (column.isNull(), column.cast("string"))
    ]
    return F.struct(
        *(F.xxhash64(F.lit(half), *hash_inputs).alias(half) for half in ("high", "low"))
    )


def _shuffle_order(salt: str) -> list[Column]:
    return [F.xxhash64(F.lit(salt), "node"), F.col("node")]


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Connect each node to its group's minimum node: one edge per node, whatever the group size."""
    grouped = nodes.filter(F.col("group").isNotNull())
    hubs = grouped.groupBy("group").agg(
        F.min("node").alias("b"), F.count("*").alias("members")
    )
    return skew_safe_join(
        grouped, hubs.filter("members > 1"), "group"
    ).withColumnRenamed("node", "a")


def _split_proportionally(total: int, proportions: Sequence[int]) -> list[int]:
    """Split `total` into proportional integer shares.

    The remainder goes to the first shards with a nonzero proportion.
    """
    denominator = sum(proportions) or 1
    shares = [total * proportion // denominator for proportion in proportions]
    eligible_shards = [
        shard for shard, proportion in enumerate(proportions) if proportion
    ]
    for shard in eligible_shards[: total - sum(shares)]:
        shares[shard] += 1
    return shares


def _remaining_capacity(labels: DataFrame, capacity: Sequence[int]) -> list[int]:
    loads = dict(labels.groupBy("shard").sum("weight").collect())
    return [max(limit - loads.get(shard, 0), 0) for shard, limit in enumerate(capacity)]


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr("array({})".format(", ".join(f"{value}L" for value in values)))


def _assign_by_capacity(nodes: DataFrame, capacity: Sequence[int]) -> DataFrame:
    """Order nodes by hash and split them into shards by cumulative weight, following `capacity`."""
    cumulative = with_cumulative_weight(
        nodes.withColumn("all", F.lit(0)), ["all"], _shuffle_order("pour"), "weight"
    )
    midpoint = F.col("before") + F.shiftright("weight", 1)
    crossed_bounds = F.filter(
        _long_array_literal(list(accumulate(capacity))), lambda bound: bound <= midpoint
    )
    return cumulative.select("node", "weight", F.size(crossed_bounds).alias("shard"))


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes that have more neighbours in another shard than in their own.

    `wish` is the target shard and `gain` is the difference in neighbour count.
    """
    neighbour_labels = labels.select(
        F.col("node").alias("neighbour"), F.col("shard").alias("wish")
    )
    neighbour_counts = (
        edges.join(neighbour_labels, "neighbour").groupBy("node", "wish").count()
    )
    local_count = F.max(
        F.when(F.col("wish") == F.col("shard"), F.col("count")).otherwise(0)
    )
    return (
        neighbour_counts.join(labels, "node")
        .groupBy("node", "weight", "shard")
        .agg(
            F.max_by("wish", F.struct("count", F.xxhash64("node", "wish"))).alias(
                "wish"
            ),
            (F.max("count") - local_count).alias("gain"),
        )
        .filter("gain > 0")
    )


def _drop_conflicting_moves(
    moves: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """If two neighbours would both move, drop one by hash so every move reduces the edge cut."""
    node_hash, neighbour_hash = (
        F.xxhash64(F.lit(iteration), name) for name in ("node", "neighbour")
    )
    moving_neighbours = moves.select(F.col("node").alias("neighbour"))
    deferred = edges.filter(node_hash < neighbour_hash).join(
        moving_neighbours, "neighbour", "semi"
    )
    return moves.join(deferred.select("node").distinct(), "node", "anti")


def _compute_move_quotas(moves: DataFrame, free_capacity: Sequence[int]) -> DataFrame:
    """Compute the weight allowed to move from each `shard` to each target shard (`wish`).

    A quota is the weight offset by the reverse flow, plus a share of the target's free capacity.
    """
    flows = moves.groupBy("shard", "wish").agg(F.sum("weight").alias("wanted"))
    reverse_flows = flows.toDF("wish", "shard", "returning")
    swapped = F.least("wanted", F.coalesce("returning", F.lit(0)))
    excess = F.col("wanted") - swapped
    reserved = F.sum(excess).over(Window.partitionBy("wish").orderBy("shard")) - excess
    available = F.greatest(
        F.get(_long_array_literal(free_capacity), "wish") - reserved, F.lit(0)
    )
    return (
        flows.join(reverse_flows, ["shard", "wish"], "left")
        .select("shard", "wish", (swapped + F.least(excess, available)).alias("quota"))
        .filter("quota > 0")
    )


def _select_moves_within_quota(moves: DataFrame, quotas: DataFrame) -> DataFrame:
    """Select the moves that fit within their quota, highest gain first."""
    keys = ["shard", "wish"]
    order = [F.desc("gain"), "weight", "node"]
    ranked = with_cumulative_weight(
        moves.join(broadcast_if_small(quotas), keys), keys, order, "weight"
    )
    return ranked.filter("before + weight <= quota").select("node", "wish")
