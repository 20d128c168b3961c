"""Root finding and connected components over `node` to `parent` edges.

Path lengths shrink geometrically. Steps use only minimums and joins, never adjacency lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.plans.joins import skew_safe_join
from tillstream.plans.reshape import explode_records
from tillstream.plans.scratch import stage


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Set each node's `parent` to its root. Requires at most one parent per node and no cycles."""
    while True:
        edges = stage(edges)
        parents = edges.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        if edges.join(parents, "parent", "semi").isEmpty():
            return edges
        new_parent = F.coalesce("grandparent", "parent").alias("parent")
        edges = edges.join(parents, "parent", "left").select("node", new_parent)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node in its component as `parent`.

    `edges` must have the same two columns, with `parent < node`. Component roots get no output row.
    Alternates large-star and small-star steps, as in Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014).
    """
    edges = stage(edges.distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every edge at its parent's smallest parent, if there is one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    new_parent = F.coalesce("smallest", "parent").alias("parent")
    return skew_safe_join(edges, grandparents, "parent", "left").select(
        "node", new_parent
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent, and make its other parents children of that parent."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_safe_join(edges, _smallest_parents(edges), "node")
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = explode_records(
        [{"id": F.col("node"), "below": True}, {"id": F.col("parent"), "below": False}]
    )
    violates_star = (F.bool_or("below") & (F.count("*") > 1)).alias("unsettled")
    return (
        edges.select(endpoints)
        .groupBy("id")
        .agg(violates_star)
        .filter("unsettled")
        .isEmpty()
    )
