"""Brand, category and funnel reports over the event history."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import summaries
from tillstream.operators import brands, categories, funnel, reports
from tillstream.operators.events import events_sql
from tillstream.plans.scratch import scratch_folder
from tillstream.sources.tables import shop_events


def views_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean price and total value of views per brand."""
    return reports.views_per_brand(shop_events(spark, data_dir))


def cart_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean price and potential revenue of cart additions per brand."""
    return reports.cart_per_brand(shop_events(spark, data_dir))


def purchase_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase count, average order value and revenue per brand."""
    return reports.purchase_per_brand(shop_events(spark, data_dir))


def brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's funnel, revenue and conversion rates, sorted by revenue descending."""
    return reports.brand_report(shop_events(spark, data_dir))


def brand_report_sql(
    spark: SparkSession, data_dir: str, statement: str = reports.BRAND_FUNNEL_STATEMENT
) -> DataFrame:
    """Run a SQL statement against the `ecommerce_events` view. Defaults to the brand funnel."""
    return events_sql(shop_events(spark, data_dir), statement)


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel metrics for the ten top-level categories with the most traffic."""
    return reports.category_report(shop_events(spark, data_dir))


def brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count, mean price and total value per brand across all event types."""
    return brands.brand_stats(shop_events(spark, data_dir))


def brand_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions and purchases for the ten most viewed brands."""
    return brands.brand_event_counts(shop_events(spark, data_dir))


def brand_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three brands by total value, mean price, revenue and conversion."""
    return brands.brand_leaders(shop_events(spark, data_dir))


def type_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by event type and brand, ranked by volume."""
    return brands.type_brand_counts(shop_events(spark, data_dir))


def brand_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between brands and top-level categories, per pair and overall."""
    return brands.brand_category_affinity(shop_events(spark, data_dir))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic share and conversion rates per top-level category."""
    return categories.category_conversion(shop_events(spark, data_dir))


def category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics at each level of the category hierarchy."""
    return categories.category_drilldown(shop_events(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each top-level category."""
    return categories.top_products_per_category(shop_events(spark, data_dir))


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise volume, reach and value per event type."""
    return funnel.funnel_summary(shop_events(spark, data_dir))


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall conversion rates between views, cart additions and purchases."""
    return funnel.conversion_rates(shop_events(spark, data_dir))


def price_band_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic share, conversion and order value per price band."""
    return funnel.price_band_conversion(shop_events(spark, data_dir))


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic, users and revenue with a 7-day rolling sum and week-on-week change."""
    return funnel.daily_trends(shop_events(spark, data_dir))


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise funnel metrics for every combination of day, brand and category filters."""
    return summaries.write_filter_cube(
        shop_events(spark, data_dir), scratch_folder(spark, "cube")
    )


def sampled_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the brand funnel, with margins of error, from a stored 10% sample."""
    output_dir = scratch_folder(spark, "sample")
    return summaries.report_from_sample(shop_events(spark, data_dir), output_dir)
