"""Popularity-based recommendations of products that a user has not interacted with.

The model is a set of popularity rankings, keyed by `shelf`: one per `category_id` and a global one.
Each orders its products by their share of its users. A user is modeled as a mixture of rankings,
weighted by how many products they interacted with in each, and a product's score is its likelihood
under that mixture.

Rankings are the same for all users. If a user has interacted with `t` products in a ranking, their
top `k` unseen products are among its first `t + k`, which avoids scoring the whole catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import coalesce_zero
from tillstream.functions.text import empty_as_null
from tillstream.functions.time import day_start_epoch
from tillstream.operators.events import (
    filter_non_empty,
    filter_by_type,
    timestamped_events,
)
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.ranking import (
    highest_first,
    top_k_per_group,
    with_cumulative_weight,
)
from tillstream.plans.reshape import scalar_aggregate
from tillstream.plans.scratch import materialize, stage
from tillstream.plans.slices import aggregate_in_slices, task_count
from tillstream.schema import FUNNEL_STEPS
from tillstream.sources.files import save_table

RECOMMENDATIONS = "recommendations"

_GLOBAL_CATEGORY = ""
# Mixture weight of the global ranking, as a pseudo-count of products the user interacted with.
_GLOBAL_WEIGHT = 10
_RANKS_PER_PAGE = 32


def filter_interactions(events: DataFrame) -> DataFrame:
    """Keep views, carts and purchases that have a user, a product and a valid timestamp."""
    return timestamped_events(
        filter_by_type(filter_non_empty(events, "user_id", "product_id"), *FUNNEL_STEPS)
    )


def get_user_products(events: DataFrame) -> DataFrame:
    """Deduplicate interactions by user and product, keeping one of the observed categories."""
    category = F.min(empty_as_null("category_id")).alias("category_id")
    return aggregate_in_slices(events, ["user_id", "product_id"], category)


def fit_popularity_rankings(user_products: DataFrame) -> DataFrame:
    """Compute each product's 1-based rank (`slot`) and share, both in its category and globally."""
    user_counts = materialize(
        user_products.groupBy("product_id", "category_id").count()
    )
    primary_categories = top_k_per_group(
        user_counts.dropna(), ["product_id"], highest_first("count", "category_id"), 1
    )
    ranking_keys = F.array_compact(F.array(F.lit(_GLOBAL_CATEGORY), "category_id"))
    popularity = (
        user_counts.groupBy("product_id")
        .agg(F.sum("count").alias("users"))
        .join(primary_categories, "product_id", "left")
        .select(F.explode(ranking_keys).alias("shelf"), "product_id", "users")
    )
    users = F.col("users")
    order = highest_first("users", "product_id")
    category_share = F.when(F.col("shelf") == _GLOBAL_CATEGORY, 0).otherwise(
        users / F.col("shelf_users")
    )
    return with_cumulative_weight(
        popularity, ["shelf"], order, F.lit(1), shelf_users=users
    ).select(
        "shelf",
        (F.col("before") + 1).alias("slot"),
        "product_id",
        category_share.alias("category_share"),
        (users / scalar_aggregate(user_counts, F.sum("count"))).alias("shop_share"),
    )


def recommend(rankings: DataFrame, user_products: DataFrame, k: int = 10) -> DataFrame:
    """Return up to `k` top-scoring unseen products per user, with `place` and `score`."""
    user_products = user_products.select("user_id", "product_id")
    categories = rankings.filter(F.col("shelf") != _GLOBAL_CATEGORY).select(
        "product_id", "shelf"
    )
    ranking_key = F.explode(F.array_compact(F.array(F.lit(_GLOBAL_CATEGORY), "shelf")))
    interests = (
        skew_safe_join(user_products, categories, "product_id", "left")
        .select("user_id", ranking_key.alias("shelf"))
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("interest"))
    )
    # A ranking that reaches `max_rank` yields at least `k` unseen products, so the best score at that
    # rank is a lower bound for the user's top `k`. Candidates below it are pruned before the shuffle.
    max_rank = F.col("interest") + k
    score = (
        F.col("interest") * F.col("category_share")
        + F.col("shop_share") * _GLOBAL_WEIGHT
    )
    min_score = coalesce_zero(F.max(score).over(Window.partitionBy("user_id"))).alias(
        "floor"
    )
    boundary_entries = interests.withColumn("slot", max_rank).join(
        rankings, ["shelf", "slot"], "left"
    )

    # Join users to whole pages of a ranking to avoid shuffling one row per rank.
    entry = F.struct("slot", "product_id", "category_share", "shop_share")
    by_page = rankings.groupBy("shelf", _page_of(F.col("slot")).alias("page"))
    pages = by_page.agg(F.collect_list(entry).alias("entries"))
    page_index = F.explode(F.sequence(F.lit(0), _page_of(max_rank)))
    user_pages = boundary_entries.select(*interests.columns, min_score).withColumn(
        "page", page_index
    )
    interaction_count, user_count = user_products.agg(
        F.count("*"), F.approx_count_distinct("user_id")
    ).first()
    num_partitions = task_count(
        user_products.sparkSession, 2 * (interaction_count + k * user_count)
    )
    candidates = (
        skew_safe_join(user_pages, pages, ["shelf", "page"])
        .select("user_id", "interest", "floor", F.inline("entries"))
        .filter((F.col("slot") <= max_rank) & (score >= F.col("floor")))
        .select("user_id", "product_id", score.alias("score"))
        .repartition(num_partitions, "user_id", "product_id")
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(user_products, ["user_id", "product_id"], "anti")
    )
    recommendations = top_k_per_group(
        candidates, ["user_id"], highest_first("score", "product_id"), k
    )
    return recommendations.select("user_id", "place", "product_id", "score")


def _page_of(rank: Column) -> Column:
    return F.floor((rank - 1) / _RANKS_PER_PAGE)


def recommend_as_of(
    events: DataFrame, cutoff: date, output: str, k: int = 10
) -> DataFrame:
    """Train on the events before `cutoff`, and save the model and every user's recommendations.

    The result adds `is_hit`: whether the user interacted with the product on or after `cutoff`.
    """
    interactions = filter_interactions(events)
    is_training = F.col("second") < day_start_epoch(cutoff)
    user_products = stage(get_user_products(interactions.filter(is_training)))
    rankings = save_table(fit_popularity_rankings(user_products), output, "shelves")
    recommendations = save_table(
        recommend(rankings, user_products, k), output, RECOMMENDATIONS
    )

    holdout = interactions.filter(~is_training).select(
        "user_id", "product_id", F.lit(True).alias("is_hit")
    )
    evaluated = recommendations.join(
        holdout.distinct(), ["user_id", "product_id"], "left"
    )
    return evaluated.select(
        *recommendations.columns, F.isnotnull("is_hit").alias("is_hit")
    )
