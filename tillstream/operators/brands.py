"""Brand comparisons beyond the standard reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import (
    STEP_COLUMNS,
    event_count,
    price_for_event_type,
    percentage,
    step_counts,
)
from tillstream.functions.prices import exact_sum, finite_or_null, round_to_cents
from tillstream.operators.events import categorized_events, filter_non_empty
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.ranking import (
    highest_first,
    top_k,
    top_k_per_group,
    with_row_number,
)
from tillstream.plans.reshape import scalar_aggregate
from tillstream.plans.scratch import materialize
from tillstream.schema import PURCHASE


def _sum_in_cents(price: Column) -> Column:
    return round_to_cents(exact_sum(price), F.sum(price))


def _mean_in_cents(price: Column) -> Column:
    return round_to_cents(F.try_divide(exact_sum(price), F.count(price)), F.avg(price))


def brand_stats(events: DataFrame) -> DataFrame:
    """Compute event count, mean price and total value per non-null brand, highest count first.

    The count excludes events with a null type. Amounts are rounded to cents.
    """
    return (
        events.filter(F.isnotnull("brand"))
        .withColumn("price", finite_or_null())
        .groupBy("brand")
        .agg(
            F.count("event_type").alias("total_events"),
            _mean_in_cents(F.col("price")).alias("avg_price"),
            _sum_in_cents(F.col("price")).alias("total_value"),
        )
        .orderBy(*highest_first("total_events", "brand"))
    )


def brand_event_counts(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the funnel counts of the `n` most viewed brands, for the brand chart."""
    counts = filter_non_empty(events, "brand").groupBy("brand").agg(*step_counts())
    # The unpartitioned window only processes the `n` rows that remain after the limit.
    rank = F.row_number().over(Window.orderBy(*highest_first("views", "brand")))
    return top_k(counts, n, "views", "brand").select(
        "brand", rank.alias("place"), *STEP_COLUMNS
    )


def brand_leaders(events: DataFrame, k: int = 3, min_views: int = 50) -> DataFrame:
    """Return the top `k` brands by each of total value, mean price, revenue and conversion rate.

    Brands with fewer than `min_views` views are excluded, so small samples do not distort the ranking.
    """
    price = F.col("price")
    measures = {
        "total_value": _sum_in_cents(price),
        "avg_price": _mean_in_cents(price),
        "revenue": _sum_in_cents(F.col("paid")),
    }
    brands = (
        filter_non_empty(events, "brand")
        .withColumns(
            {"price": finite_or_null(), "paid": price_for_event_type(PURCHASE)}
        )
        .groupBy("brand")
        .agg(*step_counts(), *(value.alias(name) for name, value in measures.items()))
        .filter(F.col("views") >= min_views)
        .withColumn("view_to_purchase_rate", percentage("purchases", "views"))
    )
    unpivoted = brands.unpivot(
        "brand", [*measures, "view_to_purchase_rate"], "measure", "measure_value"
    ).filter(F.isnotnull("measure_value"))
    top_brands = top_k_per_group(
        unpivoted, ["measure"], highest_first("measure_value", "brand"), k
    )
    return top_brands.select("measure", "place", "brand", "measure_value")


def type_brand_counts(events: DataFrame, weight: Column | None = None) -> DataFrame:
    """Count events per event type and brand, and rank the pairs by count as `place`."""
    counts = events.groupBy("event_type", "brand").agg(event_count(weight))
    return with_row_number(
        counts, [], highest_first("event_count", "event_type", "brand")
    )


def brand_category_affinity(events: DataFrame) -> DataFrame:
    """Compute the `lift` of each brand and top category pair, and Cramer's V over all pairs."""
    pair_counts = materialize(
        categorized_events(filter_non_empty(events, "brand"))
        .groupBy("brand", "top_category")
        .agg(event_count())
    )
    brand_totals = pair_counts.groupBy("brand").agg(
        F.sum("event_count").alias("brand_rows")
    )
    category_totals = pair_counts.groupBy("top_category").agg(
        F.sum("event_count").alias("category_rows")
    )

    observed = F.col("event_count")
    expected = F.col("expected_count")
    marginal_product = F.col("brand_rows").cast("decimal(18,0)") * F.col(
        "category_rows"
    )
    pairs = skew_safe_join(
        skew_safe_join(pair_counts, brand_totals, "brand"),
        category_totals,
        "top_category",
    ).withColumn(
        "expected_count",
        marginal_product.cast("double")
        / scalar_aggregate(pair_counts, F.sum(observed)),
    )

    # Each unobserved pair contributes its expected count to chi-squared. These sum to `n` minus the
    # expected counts of the observed pairs, so unobserved pairs do not need to be enumerated.
    n = F.sum(observed)
    unobserved_term = (n.cast("decimal(18,0)") * n - F.sum(marginal_product)).cast(
        "double"
    ) / n
    chi_squared = F.sum(F.pow(observed - expected, 2) / expected) + unobserved_term
    min_cardinality = F.least(
        F.count_distinct("brand"), F.count_distinct("top_category")
    )
    cramers_v = F.sqrt(F.try_divide(chi_squared, n * (min_cardinality - 1)))
    return pairs.select(
        "brand",
        "top_category",
        observed,
        expected,
        (observed / expected).alias("lift"),
        scalar_aggregate(pairs, cramers_v).alias("cramers_v"),
    )
