"""Funnel metrics: overall, by price band, by day and by every combination of dashboard filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import (
    FUNNEL_COLUMNS,
    STEP_COLUMNS,
    event_count,
    funnel_measures,
    price_for_event_type,
    percentage,
    revenue,
    step_counts,
    sum_columns,
    view_rates,
)
from tillstream.functions.prices import band_label, band_number, finite_or_null
from tillstream.functions.text import empty_as_null, fill_missing_category, top_category
from tillstream.operators.events import timestamped_events
from tillstream.plans.ordered import explode_to_later_periods
from tillstream.plans.reshape import scalar_row_count
from tillstream.plans.slices import SLICE, apply_in_slices
from tillstream.schema import PURCHASE

_DAYS_PER_WEEK = 7
# Each event expands to eight cube cells, but shares the coarse ones with the same user's other events.
_CELLS_PER_EVENT = 4


def _distinct_users() -> Column:
    return F.count_distinct(empty_as_null("user_id"))


def funnel_summary(events: DataFrame) -> DataFrame:
    """Compute event count, unique users and total value per event type, including non-funnel types."""
    summary = events.groupBy("event_type").agg(
        event_count(),
        F.count_distinct("user_id").alias("unique_users"),
        F.sum(finite_or_null()).alias("total_value"),
    )
    return summary.orderBy(F.asc_nulls_last("event_type"))


def conversion_rates(events: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return one row with the three funnel step counts and the conversion rates between them."""
    cart_to_purchase = percentage("purchases", "carts").alias("cart_to_purchase_rate")
    return events.agg(*step_counts(weight)).select(
        *STEP_COLUMNS, *view_rates(), cart_to_purchase
    )


def price_band_conversion(events: DataFrame) -> DataFrame:
    """Compute traffic share, conversion rates and order value per price band."""
    bands = events.groupBy(band_number().alias("band_no")).agg(
        *funnel_measures(),
        F.avg(price_for_event_type(PURCHASE)).alias("avg_order_value"),
    )
    return bands.select(
        band_label("band_no").alias("price_range"),
        "event_count",
        *STEP_COLUMNS,
        percentage("event_count", scalar_row_count(events)).alias("event_share"),
        *view_rates(),
        "revenue",
        "avg_order_value",
    )


def daily_trends(events: DataFrame) -> DataFrame:
    """Compute traffic, active users and revenue per UTC day.

    Includes rolling 7-day revenue and the week-over-week purchase ratio.
    """
    daily_metrics = (
        timestamped_events(events)
        .groupBy("event_date")
        .agg(*step_counts(), _distinct_users().alias("active_users"), revenue())
    )
    lag_days = F.col("age")

    def lag_metric(days: int, name: str) -> Column:
        return F.sum(F.when(lag_days == days, F.col(name)))

    purchase_ratio = F.try_divide(
        lag_metric(0, "purchases"), lag_metric(_DAYS_PER_WEEK, "purchases")
    )
    return (
        explode_to_later_periods(daily_metrics, "event_date", _DAYS_PER_WEEK)
        .groupBy(F.col("target").alias("event_date"))
        .agg(
            *(
                lag_metric(0, name).alias(name)
                for name in daily_metrics.drop("event_date").columns
            ),
            F.sum(F.when(lag_days < _DAYS_PER_WEEK, F.col("revenue"))).alias(
                "revenue_7d"
            ),
            purchase_ratio.alias("purchases_vs_last_week"),
        )
        .filter(F.isnotnull("views"))
    )


def filter_cube(events: DataFrame) -> DataFrame:
    """Build a cube of funnel metrics and distinct users over day, brand and top category.

    `by_date`, `by_brand` and `by_category` indicate which dimensions a row is grouped by. Events are
    partitioned by user before being exploded into cube cells, so each task counts a disjoint set of
    users.
    """
    grouping_flags = {
        "event_date": "by_date",
        "brand": "by_brand",
        "top_category": "by_category",
    }
    cube_keys = [*grouping_flags.values(), *grouping_flags]

    def aggregate_per_user(df: DataFrame) -> DataFrame:
        for dimension, flag in grouping_flags.items():
            df = df.withColumn(flag, F.explode(F.lit([False, True])))
            df = df.withColumn(dimension, F.when(F.col(flag), F.col(dimension)))
        return df.groupBy(SLICE, *cube_keys, "user_id").agg(*funnel_measures())

    enriched = timestamped_events(events).withColumn(
        "top_category", top_category(fill_missing_category())
    )
    projected = enriched.select(*grouping_flags, "user_id", "event_type", "price")
    return (
        apply_in_slices(
            projected, ["user_id"], aggregate_per_user, growth=_CELLS_PER_EVENT
        )
        .groupBy(*cube_keys)
        .agg(
            *sum_columns(*FUNNEL_COLUMNS),
            F.count(empty_as_null("user_id")).alias("unique_users"),
        )
    )
