"""Infer each product's top-level category from session and brand co-occurrence.

Products that share a session or brand with the target product vote for their own categories. The
target's own vote is excluded (leave-one-out), so predictions for labelled products can be evaluated
without label leakage.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.text import non_empty
from tillstream.operators.events import categorized_events, filter_non_empty
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.ranking import highest_first, top_k, top_k_per_group
from tillstream.plans.reshape import explode_records, to_struct_array
from tillstream.plans.scratch import materialize, stage
from tillstream.sources.files import save_table

# Total vote weight per context (a session or a brand). Weights are integers so that ties do not
# depend on summation order.
_SESSION_VOTES = 10**9
_BRAND_VOTES = 2 * 10**9


def assign_categories(events: DataFrame, output: str) -> DataFrame:
    """Return each product's `known_category` (null if it never had one) and `predicted_category`.

    Predictions for products without a known category are saved to `<output>/category_assignments`.
    """
    product_events = filter_non_empty(events, "product_id")
    category_counts = (
        categorized_events(product_events).groupBy("product_id", "top_category").count()
    )
    most_frequent = top_k_per_group(
        category_counts, ["product_id"], highest_first("count", "top_category"), 1
    )
    known_categories = stage(
        most_frequent.select(
            "product_id", F.col("top_category").alias("known_category")
        )
    )

    contexts = [
        {"votes": _SESSION_VOTES, "context": F.col("user_session")},
        {"votes": _BRAND_VOTES, "context": F.col("brand")},
    ]
    memberships = (
        product_events.select("product_id", explode_records(contexts))
        .filter(non_empty("context"))
        .distinct()
    )
    context_products = stage(
        skew_safe_join(memberships, known_categories, "product_id", "left")
    )
    products = (
        product_events.select("product_id")
        .distinct()
        .join(known_categories, "product_id", "left")
    )
    prediction = F.coalesce("category", _fallback_category(known_categories)).alias(
        "predicted_category"
    )
    assignments = materialize(
        products.join(_predict_by_vote(context_products), "product_id", "left").select(
            *products.columns, prediction
        )
    )
    uncategorized = assignments.filter(F.isnull("known_category")).drop(
        "known_category"
    )
    save_table(uncategorized, output, "category_assignments")
    return assignments


def _fallback_category(known_categories: DataFrame) -> Column:
    """For a product without company: the most common category among all other products."""
    counts = known_categories.groupBy("known_category").count()
    most_frequent = top_k(counts, 2, "count", "known_category").collect() or [(None, 0)]
    own_category = F.col("known_category")
    candidates = to_struct_array(
        {
            "deficit": own_category.eqNullSafe(category).cast("bigint") - count,
            "category": category,
        }
        for category, count in most_frequent
    )
    return F.array_min(candidates)["category"]


def _predict_by_vote(context_products: DataFrame) -> DataFrame:
    """Predict each product's `category` by weighted vote.

    Products are joined to per-context vote counts to avoid a pairwise self-join.
    """
    context_keys = ["votes", "context"]
    vote_counts = (
        context_products.filter(F.isnotnull("known_category"))
        .groupBy(*context_keys, F.col("known_category").alias("category"))
        .agg(F.count("*").alias("in_favour"))
        .withColumn(
            "voters", F.sum("in_favour").over(Window.partitionBy(*context_keys))
        )
    )
    own_category = F.col("known_category")
    category_votes = F.col("in_favour") - own_category.eqNullSafe(
        F.col("category")
    ).cast("int")
    total_votes = F.col("voters") - own_category.isNotNull().cast("int")
    category_scores = (
        skew_safe_join(context_products, vote_counts, context_keys)
        .filter(category_votes > 0)
        .groupBy("product_id", "category")
        .agg(
            F.sum(F.ceil(category_votes / total_votes * F.col("votes"))).alias(
                "support"
            )
        )
    )
    predictions = top_k_per_group(
        category_scores, ["product_id"], highest_first("support", "category"), 1
    )
    return predictions.select("product_id", "category")
