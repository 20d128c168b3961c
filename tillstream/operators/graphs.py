"""Graph analytics on the product and user graphs derived from sessions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import is_event_type, total, sum_columns
from tillstream.operators.events import (
    filter_non_empty,
    hour_block,
    filter_by_type,
    timestamped_events,
)
from tillstream.plans.components import connected_components, find_forest_roots
from tillstream.plans.fixed_point import solve
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.ordered import with_next
from tillstream.plans.reshape import explode_records, scalar_aggregate
from tillstream.plans.scratch import materialize, stage
from tillstream.plans.slices import SLICE, apply_in_slices
from tillstream.schema import CART, FUNNEL_STEPS, PURCHASE, VIEW

_JOURNEY_ORDER = ("second", "is_cart", "state")


def product_navigation_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank over transitions between consecutive product views in a session.

    Scores sum to 1, and each is within the relative `tolerance` of its converged value.
    """
    views = (
        timestamped_events(
            filter_by_type(filter_non_empty(events, "user_session", "product_id"), VIEW)
        )
        .select("user_session", "second", "product_id")
        .distinct()
    )
    steps = with_next(
        views, ["user_session"], ["second", "product_id"], hour_block(), "product_id"
    )
    # Keep views with no outgoing transition (null target) so their products are still ranked.
    target = F.nullif("next.product_id", "product_id").alias("target")
    transitions = stage(
        steps.groupBy(F.col("product_id").alias("source"), target).count()
    )

    count = F.when(F.isnotnull("target"), F.col("count"))
    endpoints = [
        {"node": F.col("source"), "moves_in": None, "moves_out": count},
        {"node": F.col("target"), "moves_in": count, "moves_out": None},
    ]
    products = materialize(
        transitions.select(explode_records(endpoints))
        .filter(F.isnotnull("node"))
        .groupBy("node")
        .agg(*sum_columns("moves_in", "moves_out"))
    )
    edges = (
        transitions.filter(F.isnotnull("target"))
        .join(products, F.col("source") == F.col("node"))
        .withColumn("weight", F.col("count") * damping / F.col("moves_out"))
    )

    # Teleportation is uniform, so it only scales the solution: give each product a base rank of 1
    # and normalise afterwards.
    avg_moves_in = F.greatest(scalar_aggregate(products, F.avg("moves_in")), F.lit(1))
    initial_rank = 1 + F.col("moves_in") / avg_moves_in * (damping / (1 - damping))
    nodes = products.withColumns({"rank": initial_rank, "rank_base": F.lit(1.0)})
    # The error is bounded by the last change times the length of the random walks contributing to
    # a rank. The damping factor bounds that length.
    walk_length = F.log(F.count("*")) / -math.log(damping) + (1 - damping) ** -2
    relative_change = F.max(F.col("rank_change") / F.greatest("rank", F.lit(1.0)))
    ranks = solve(
        nodes, edges, ["rank"], relative_change * walk_length <= tolerance / 2
    )

    score = (F.col("rank") / scalar_aggregate(ranks, F.sum("rank"))).alias("score")
    return ranks.select(
        F.col("node").alias("product_id"), "moves_in", "moves_out", score
    )


def journey_purchase_probability(
    events: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the probability of reaching a purchase from each product's view and cart states.

    Sessions are truncated at their first purchase. Their transitions define a Markov chain whose
    absorbing states are purchase and abandonment.
    """
    transitions = stage(_journey_transitions(events))
    # Self-loops only delay the next transition, so exclude them from the outgoing weights.
    is_exit = ~F.col("source").eqNullSafe(F.col("target"))
    converted_count = F.when(F.col("bought"), F.col("count"))
    states = materialize(
        transitions.groupBy(F.col("source").alias("node")).agg(
            F.sum("visits").alias("visits"),
            F.sum(F.when(is_exit, F.col("count"))).alias("exits"),
            total(F.when(F.isnull("target"), converted_count)).alias("sales"),
            (total(converted_count) / F.sum("count")).alias("chance"),
        )
    )
    edges = _build_reverse_edges(transitions, states)
    # The error is bounded by the last change times the expected number of remaining steps, so
    # solve for that number as well.
    nodes = states.selectExpr(
        "*", "sales / exits AS chance_base", "1D AS steps", "1D AS steps_base"
    )
    relative_change = F.max(
        F.col("chance_change") / F.greatest(F.abs("chance"), F.lit(1e-300))
    )
    converged = (F.max("steps_change") <= 0.5) & (
        relative_change * F.max("steps") <= tolerance / 2
    )
    return solve(nodes, edges, ["chance", "steps"], converged).select(
        F.substring_index("node", ":", 1).alias("event_type"),
        F.substr("node", F.instr("node", ":") + 1).alias("product_id"),
        "visits",
        F.least(F.greatest("chance", F.lit(0.0)), F.lit(1.0)).alias(
            "purchase_probability"
        ),
    )


def _build_reverse_edges(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Build the edges that propagate probability from each state to its predecessors.

    Crawlers produce long chains of states with a single outgoing edge. Path compression links each
    one directly to the end of its chain, which would otherwise take one iteration per state.
    """
    edges = materialize(
        transitions.filter(F.col("source") != F.col("target"))
        .groupBy(F.col("source").alias("node"), F.col("target").alias("parent"))
        .agg(*sum_columns("count"))
        .join(states, "node")
        .selectExpr("node", "parent", "count / exits AS weight")
    )
    chain_roots = find_forest_roots(edges.filter("weight = 1").drop("weight"))
    compressed = edges.filter("weight < 1").unionByName(
        chain_roots.withColumn("weight", F.lit(1.0))
    )
    return compressed.withColumnsRenamed({"parent": "source", "node": "target"})


def _journey_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between states (`type:product`). A null `target` ends the journey.

    Duplicate events may collapse into one step in `count`; `visits` includes them all.
    """
    # A purchase ends the journey, so only purchase rows have a null state.
    state = F.when(
        ~is_event_type(PURCHASE), F.concat_ws(":", "event_type", "product_id")
    )
    rows = timestamped_events(
        filter_by_type(
            filter_non_empty(events, "user_session", "product_id"), *FUNNEL_STEPS
        )
    ).select(
        "user_session",
        "second",
        is_event_type(CART).alias("is_cart"),
        state.alias("state"),
    )
    return (
        apply_in_slices(
            rows, ["user_session"], _steps_by_session, in_place=_steps_by_hour
        )
        .groupBy(
            F.col("state").alias("source"),
            F.col("next.state").alias("target"),
            F.isnotnull("sold_at").alias("bought"),
        )
        .agg(F.count("*").alias("count"), F.sum("count").alias("visits"))
    )


def _steps_by_session(rows: DataFrame) -> DataFrame:
    """Return journey steps with `sold_at` and `next`. Each session must be in a single slice."""
    window = Window.partitionBy(SLICE, "user_session")
    sold_at = F.min(F.when(F.isnull("state"), F.col("second"))).over(window)
    next_step = F.lead(F.struct("state")).over(window.orderBy(*_JOURNEY_ORDER))
    steps = _filter_before_purchase(rows.withColumn("sold_at", sold_at))
    return steps.withColumns({"count": F.lit(1), "next": next_step})


def _steps_by_hour(rows: DataFrame) -> DataFrame:
    """Like `_steps_by_session`, but for sessions of any size. Costs three extra shuffles."""
    purchases = rows.filter(F.isnull("state")).groupBy("user_session")
    first_purchases = purchases.agg(F.min("second").alias("sold_at"))
    counts = (
        rows.filter(F.isnotnull("state"))
        .groupBy("user_session", *_JOURNEY_ORDER)
        .count()
    )
    steps = _filter_before_purchase(
        skew_safe_join(counts, first_purchases, "user_session", "left")
    )
    return with_next(steps, ["user_session"], _JOURNEY_ORDER, hour_block(), "state")


def _filter_before_purchase(rows: DataFrame) -> DataFrame:
    in_journey = F.isnull("sold_at") | (F.col("second") <= F.col("sold_at"))
    return rows.filter(F.isnotnull("state") & in_journey)


def linked_user_groups(events: DataFrame) -> DataFrame:
    """Group users into connected components based on shared sessions.

    Each user is linked to the session's minimum user ID, so a session adds at most one edge each.
    """
    user_sessions = stage(
        filter_non_empty(events, "user_id").select("user_id", "user_session").distinct()
    )
    valid_sessions = filter_non_empty(user_sessions, "user_session")
    shared_sessions = (
        valid_sessions.groupBy("user_session")
        .agg(F.min("user_id").alias("parent"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = (
        skew_safe_join(valid_sessions, shared_sessions, "user_session")
        .filter(F.col("user_id") != F.col("parent"))
        .select(F.col("user_id").alias("node"), "parent")
    )
    non_root_users = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = non_root_users.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members = skew_safe_join(non_root_users, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("user_id", F.col("group_id"))
    )
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
