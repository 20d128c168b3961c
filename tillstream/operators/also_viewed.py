"""Top-k similar products by the Jaccard similarity of their viewing sessions.

The result is exact and covers all sessions. A crawler session can contain most of the catalogue,
and enumerating its pairs would be quadratic, so *wide* sessions are not expanded into pairs:

* Each product has a list of the wide sessions that it occurs in. Intersecting two lists gives the
  wide-session co-occurrence count of a candidate pair that was generated elsewhere.
* Pairs from ordinary sessions, and from products whose lists are close in sort order, give each
  product a lower bound (`floor`): the similarity that any additional neighbour has to reach.
* Pairs that co-occur only in wide sessions are found by exact prefix filtering. The bound implies a
  minimum overlap of `n` sessions, so `n - 1` sessions can be skipped. Among products with identical
  lists the least viewed always have the highest similarity, so only `k + 1` of them are candidates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import coalesce_zero
from tillstream.operators.events import filter_non_empty, filter_by_type
from tillstream.plans.joins import TILE_SIZE, join_in_tiles, skew_safe_join, tile_count
from tillstream.plans.ranking import highest_first, top_k_per_group, with_row_number
from tillstream.plans.reshape import explode_records
from tillstream.plans.scratch import stage
from tillstream.schema import VIEW

_MIN_SHARED_SESSIONS = 2
_WIDE_SESSION_TILES = 4
_NEIGHBOURS_PER_RANK = 3


def also_viewed_products(
    events: DataFrame, k: int = 5, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each product's `k` most similar products among those sharing two or more sessions.

    `tile_size` affects only performance.
    """
    views = stage(
        filter_by_type(filter_non_empty(events, "user_session", "product_id"), VIEW)
        .select("user_session", "product_id")
        .distinct()
    )
    multi_tile_sessions = stage(
        views.groupBy("user_session")
        .agg(tile_count(F.count("*"), tile_size))
        .filter(F.col("tiles") > 1)
    )
    products = (
        views.groupBy("product_id")
        .agg(F.count("*").alias("sessions"))
        .filter(F.col("sessions") >= _MIN_SHARED_SESSIONS)
    )
    tiled_views = views.join(multi_tile_sessions, "user_session", "left").fillna(
        {"tiles": 1}
    )
    is_wide = F.col("tiles") > _WIDE_SESSION_TILES
    cooccurrences = _generate_product_pairs(
        tiled_views.filter(~is_wide), "user_session", shared=1
    )
    if multi_tile_sessions.filter(is_wide).isEmpty():
        return _top_k_similar(
            _score_pairs(_sum_cooccurrences(cooccurrences), products), k
        )

    wide_sessions = with_row_number(
        multi_tile_sessions.filter(is_wide), [], highest_first("tiles", "user_session")
    )
    session_lists = stage(
        skew_safe_join(views, wide_sessions, "user_session")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_list("place")).alias("wide_sessions"))
        .join(products, "product_id")
    )
    block_id = F.floor(F.col("place") / (_NEIGHBOURS_PER_RANK * k)).alias("run")
    blocks = with_row_number(
        session_lists, [], ["wide_sessions", "sessions", "product_id"]
    )
    blocks = stage(blocks.select("product_id", block_id, F.lit(1).alias("tiles")))
    candidates = _sum_cooccurrences(
        cooccurrences.union(_generate_product_pairs(blocks, "run", shared=0))
    )
    wide_overlap = coalesce_zero(
        F.array_size(F.array_intersect("low_wide_sessions", "high_wide_sessions"))
    )
    pairs = _join_product_column(
        candidates, session_lists, "wide_sessions", "left"
    ).select("low", "high", (F.col("shared") + wide_overlap).alias("shared"))
    known = stage(_top_k_similar(_score_pairs(pairs, products), k))
    wide_neighbours = _top_k_similar(
        _wide_companions(session_lists, known, k, tile_size), k
    )
    # Deduplicate with max: for a pair in both results, `known` counts all sessions and is never lower.
    max_metrics = (
        F.max(name).alias(name) for name in ("shared_sessions", "similarity")
    )
    return _top_k_similar(
        known.union(wide_neighbours)
        .groupBy("product_id", "other_product_id")
        .agg(*max_metrics),
        k,
    )


def _sum_cooccurrences(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy("low", "high").agg(F.sum("shared").alias("shared"))


def _generate_product_pairs(views: DataFrame, group: str, shared: int) -> DataFrame:
    """Generate all product ID pairs (`low` < `high`) per group, each with a count of `shared`."""
    low = F.col("a.product_id")
    high = F.col("b.product_id")
    return (
        join_in_tiles(views, views, [group], "product_id")
        .filter(low < high)
        .select(low.alias("low"), high.alias("high"), F.lit(shared).alias("shared"))
    )


def _wide_companions(
    session_lists: DataFrame, known: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Find neighbours that outrank a product's `k`-th known one on wide-session overlap alone."""

    def explode_skipping_widest(products: DataFrame, overlap: Column) -> DataFrame:
        remaining_sessions = F.slice(
            "wide_sessions", overlap.cast("int"), F.size("wide_sessions")
        )
        return products.withColumn("wide", F.explode(remaining_sessions))

    def similarity(shared: Column) -> Column:
        return shared / (F.col("a.sessions") + F.col("b.sessions") - shared)

    def passes_threshold(shared: Column) -> Column:
        wins_tiebreak = (similarity(shared) == threshold) & (
            F.col("b.product_id") < F.col("rival")
        )
        return (similarity(shared) > threshold) | wins_tiebreak

    threshold = F.col("floor")
    min_shared = F.lit(_MIN_SHARED_SESSIONS)
    thresholds = known.filter(F.col("place") == k).select(
        "product_id", "similarity", "other_product_id"
    )
    probes = session_lists.join(
        thresholds.toDF("product_id", "floor", "rival"), "product_id", "left"
    )
    required_overlap = F.greatest(
        F.ceil(threshold * F.col("sessions") * (1 - 1e-12)), min_shared
    )
    probes = explode_skipping_widest(probes.fillna({"floor": 0.0}), required_overlap)
    candidates = top_k_per_group(
        session_lists, ["wide_sessions"], ["sessions", "product_id"], k + 1
    )
    candidates = explode_skipping_widest(candidates, min_shared)
    tile_counts = candidates.groupBy("wide").agg(tile_count(F.count("*"), tile_size))
    join_sides = (
        skew_safe_join(side, tile_counts, "wide") for side in (probes, candidates)
    )

    intersection = F.array_intersect("a.wide_sessions", "b.wide_sessions")
    max_shared = F.least(F.size("a.wide_sessions"), F.size("b.wide_sessions"))
    shared = F.size(intersection)
    return (
        join_in_tiles(*join_sides, ["wide"], "product_id")
        .filter(
            (F.col("a.product_id") != F.col("b.product_id"))
            & passes_threshold(max_shared)
        )
        # Deduplicate pairs by keeping only the match from their narrowest shared session.
        .filter(
            (F.array_max(intersection) == F.col("wide"))
            & (shared >= min_shared)
            & passes_threshold(shared)
        )
        .select(
            "a.product_id",
            F.col("b.product_id").alias("other_product_id"),
            shared.cast("bigint").alias("shared_sessions"),
            similarity(shared).alias("similarity"),
        )
    )


def _join_product_column(
    pairs: DataFrame, products: DataFrame, column: str, how: str
) -> DataFrame:
    """Join `column` for both products of each pair, as `low_<column>` and `high_<column>`."""
    for side in ("low", "high"):
        lookup = products.select("product_id", column).toDF(side, f"{side}_{column}")
        pairs = skew_safe_join(pairs, lookup, side, how)
    return pairs


def _score_pairs(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Compute Jaccard similarity for pairs with enough shared sessions and emit both directions."""
    shared = F.col("shared")
    union_size = F.col("low_sessions") + F.col("high_sessions") - shared
    directions = [
        {"product_id": F.col("low"), "other_product_id": F.col("high")},
        {"product_id": F.col("high"), "other_product_id": F.col("low")},
    ]
    pair_counts = _join_product_column(
        pairs.filter(shared >= _MIN_SHARED_SESSIONS), products, "sessions", "inner"
    )
    return pair_counts.select(
        explode_records(directions),
        shared.alias("shared_sessions"),
        (shared / union_size).alias("similarity"),
    )


def _top_k_similar(scored_pairs: DataFrame, k: int) -> DataFrame:
    order = highest_first("similarity", "other_product_id")
    return top_k_per_group(scored_pairs, ["product_id"], order, k).select(
        "product_id", "place", "other_product_id", "shared_sessions", "similarity"
    )
