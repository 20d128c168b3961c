"""Reports over the category hierarchy. A category code is a dotted path such as `sound.speakers`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import (
    FUNNEL_COLUMNS,
    STEP_COLUMNS,
    event_count,
    funnel_measures,
    percentage,
    revenue,
    step_counts,
    sum_columns,
    view_rates,
)
from tillstream.functions.text import empty_as_null, fill_missing_category
from tillstream.operators.events import (
    categorized_events,
    filter_non_empty,
    filter_by_type,
)
from tillstream.plans.ranking import top_k_per_group
from tillstream.plans.reshape import scalar_row_count
from tillstream.plans.scratch import materialize
from tillstream.schema import PURCHASE, VIEW


def category_conversion(events: DataFrame) -> DataFrame:
    """Compute each top category's conversion rates and share of all events, including uncategorized."""
    counts = (
        categorized_events(events)
        .groupBy("top_category")
        .agg(event_count(), *step_counts())
    )
    share = percentage("event_count", scalar_row_count(events)).alias("event_share")
    return counts.select(
        "top_category", "event_count", *STEP_COLUMNS, share, *view_rates()
    )


def category_drilldown(events: DataFrame) -> DataFrame:
    """Roll up funnel metrics and distinct product counts to every node of the category tree.

    Events are pre-aggregated by code and product before being exploded to their ancestor nodes.
    """
    leaves = events.groupBy(
        fill_missing_category().alias("code"),
        empty_as_null("product_id").alias("product_id"),
    ).agg(*funnel_measures())
    depths = F.sequence(F.lit(1), F.regexp_count("code", F.lit(r"\.")) + 1)
    nodes = (
        leaves.withColumn("depth", F.explode(depths))
        .groupBy(
            F.expr("substring_index(code, '.', depth)").alias("category_path"), "depth"
        )
        .agg(
            *sum_columns(*FUNNEL_COLUMNS),
            F.count_distinct("product_id").alias("products")
        )
    )
    parent = F.when(
        F.col("depth") > 1, F.expr("substring_index(category_path, '.', depth - 1)")
    )
    return nodes.select(
        "category_path",
        parent.alias("parent_path"),
        "depth",
        *FUNNEL_COLUMNS,
        "products"
    )


def top_products_per_category(events: DataFrame, k: int = 5) -> DataFrame:
    """Return each top category's `k` best sellers, with their share of the category's purchases."""
    product_events = categorized_events(filter_non_empty(events, "product_id"))
    product_sales = materialize(
        filter_by_type(product_events, VIEW, PURCHASE)
        .groupBy("top_category", "product_id")
        .agg(*step_counts(), revenue())
        .filter(F.col("purchases") > 0)
    )
    order = [F.desc("purchases"), F.desc("views"), F.asc("product_id")]
    category_totals = product_sales.groupBy("top_category").agg(
        F.sum("purchases").alias("sold")
    )
    share = (F.col("purchases") / F.col("sold")).alias("purchase_share")
    return (
        top_k_per_group(product_sales, ["top_category"], order, k)
        .join(category_totals, "top_category")
        .select(
            "top_category",
            "place",
            "product_id",
            "purchases",
            "views",
            "revenue",
            share,
        )
    )
