"""The five standard reports: one per funnel step, the brand funnel and the category funnel.

Null brands form their own group, and only finite prices are summed. Each report is derived from
additive aggregates, so `standard_reports` can build all five from one scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName
from tillstream.functions.measures import (
    STEP_COLUMNS,
    STEP_COLUMN_BY_EVENT_TYPE,
    event_count,
    coalesce_zero,
    price_for_event_type,
    step_counts,
    total,
    view_rates,
)
from tillstream.functions.text import top_category
from tillstream.operators.events import categorized_events, filter_by_type
from tillstream.plans.ranking import highest_first, top_k
from tillstream.plans.scratch import materialize
from tillstream.schema import CART, FUNNEL_STEPS, PURCHASE, VIEW

# Default number of top-level categories in a report.
TOP_CATEGORIES = 10

# Output column names for each step's count, mean price and price sum.
_STEP_METRICS = {
    VIEW: ("view_count", "avg_price", "total_value"),
    CART: ("cart_count", "avg_price", "potential_revenue"),
    PURCHASE: ("purchase_count", "avg_order_value", "total_revenue"),
}

# Sort keys per report: the measure (descending) and the tie-breaker column.
REPORT_ORDER = {
    "views_per_brand": ("view_count", "brand"),
    "cart_per_brand": ("cart_count", "brand"),
    "purchase_per_brand": ("purchase_count", "brand"),
    "brand_report": ("revenue", "brand"),
    "category_report": ("event_count", "top_category"),
}

# The brand funnel in Spark SQL, as a starting point for analysts' own queries.
BRAND_FUNNEL_STATEMENT = """
WITH funnel AS (
    SELECT brand,
           count_if(event_type = 'view') AS views,
           count_if(event_type = 'cart') AS carts,
           count_if(event_type = 'purchase') AS purchases,
           sum(price) FILTER (WHERE event_type = 'purchase' AND abs(price) < double('inf')) AS sold
    FROM ecommerce_events
    GROUP BY brand
)
SELECT brand, views, carts, purchases, coalesce(sold, 0D) AS revenue,
       (20000 * carts + views) DIV nullif(2 * views, 0) / 100D AS view_to_cart_rate,
       (20000 * purchases + views) DIV nullif(2 * views, 0) / 100D AS view_to_purchase_rate
FROM funnel
"""


def views_per_brand(events: DataFrame) -> DataFrame:
    """Return the view count, mean price and total value per brand, most viewed first."""
    return sort_report(_build_step_report(events, VIEW), "views_per_brand")


def cart_per_brand(events: DataFrame) -> DataFrame:
    """Return the add-to-cart count, mean price and potential revenue per brand."""
    return sort_report(_build_step_report(events, CART), "cart_per_brand")


def purchase_per_brand(events: DataFrame) -> DataFrame:
    """Return purchase count, average order value and revenue per brand. Each event is one order."""
    return sort_report(_build_step_report(events, PURCHASE), "purchase_per_brand")


def brand_funnel(events: DataFrame) -> DataFrame:
    """Return views, carts, purchases, revenue and conversion rates per brand, unsorted."""
    return _brand_funnel(_aggregate_steps(events, "brand"))


def brand_report(events: DataFrame) -> DataFrame:
    """Return the brand funnel sorted by revenue, descending."""
    return sort_report(brand_funnel(events), "brand_report")


def category_report(events: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Count events, views, carts and purchases for the `n` most frequent top-level categories."""
    return _category_funnel(
        _aggregate_steps(categorized_events(events), "top_category"), n
    )


def standard_reports(events: DataFrame) -> tuple[int, dict[str, DataFrame]]:
    """Return the event count and all five reports by name, unsorted. Scans the input eagerly."""
    aggregates = materialize(
        _aggregate_steps(events, "brand", top_category().alias("top_category"))
    )
    sums = [
        F.sum(name).alias(name)
        for name in aggregates.drop("brand", "top_category").columns
    ]
    brands = aggregates.groupBy("brand").agg(*sums)
    categories = (
        aggregates.filter(F.isnotnull("top_category"))
        .groupBy("top_category")
        .agg(*sums)
    )
    return aggregates.agg(total("event_count")).first()[0], {
        "views_per_brand": _format_step_report(brands, VIEW),
        "cart_per_brand": _format_step_report(brands, CART),
        "purchase_per_brand": _format_step_report(brands, PURCHASE),
        "brand_report": _brand_funnel(brands),
        "category_report": _category_funnel(categories, TOP_CATEGORIES),
    }


def sort_report(report: DataFrame, name: str) -> DataFrame:
    """Sort a standard report for display, using its keys in `REPORT_ORDER`."""
    return report.orderBy(*highest_first(*REPORT_ORDER[name]))


def _aggregate_steps(events: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate counts and price sums per step. Catalyst prunes those a report does not use."""
    return events.groupBy(*keys).agg(
        event_count(),
        *step_counts(),
        *(
            F.sum(price_for_event_type(step)).alias(f"{step}_value")
            for step in FUNNEL_STEPS
        ),
        *(
            F.count(price_for_event_type(step)).alias(f"{step}_priced")
            for step in FUNNEL_STEPS
        ),
    )


def _build_step_report(events: DataFrame, step: str) -> DataFrame:
    return _format_step_report(
        _aggregate_steps(filter_by_type(events, step), "brand"), step
    )


def _format_step_report(aggregates: DataFrame, step: str) -> DataFrame:
    count = F.col(STEP_COLUMN_BY_EVENT_TYPE[step])
    value = f"{step}_value"
    report = aggregates.filter(count > 0).select(
        "brand", count, F.try_divide(value, f"{step}_priced"), value
    )
    return report.toDF("brand", *_STEP_METRICS[step])


def _brand_funnel(aggregates: DataFrame) -> DataFrame:
    revenue = coalesce_zero(f"{PURCHASE}_value").alias("revenue")
    return aggregates.select("brand", *STEP_COLUMNS, revenue, *view_rates())


def _category_funnel(aggregates: DataFrame, n: int) -> DataFrame:
    report = aggregates.select("top_category", "event_count", *STEP_COLUMNS)
    return top_k(report, n, *REPORT_ORDER["category_report"])
