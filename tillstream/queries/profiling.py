"""Data profiling queries for the event history: missing values, distributions, prices and drift."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.text import parse_whole_number
from tillstream.operators import events, prices, profiling, quality_rules, sketches
from tillstream.sources.tables import backfill_events, shop_events


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and column names of the event history."""
    return profiling.dataset_overview(shop_events(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schema, missing values and cardinality of each column."""
    return profiling.column_profile(shop_events(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for all columns, including string columns."""
    return profiling.describe_events(shop_events(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for price and for the integer values in the three ID columns."""
    id_columns = {
        name: parse_whole_number(name)
        for name in ("product_id", "category_id", "user_id")
    }
    return profiling.describe_numeric(
        shop_events(spark, data_dir).withColumns(id_columns)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or NaN values per column."""
    return profiling.null_counts(shop_events(spark, data_dir))


def null_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of null or NaN values per column."""
    return profiling.null_percentages(shop_events(spark, data_dir))


def blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null or empty values per string column."""
    return profiling.blank_counts(shop_events(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of non-null values per column."""
    return profiling.completeness(shop_events(spark, data_dir))


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count per column."""
    return profiling.cardinality(shop_events(spark, data_dir))


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count per column."""
    return sketches.approx_cardinality(shop_events(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct session and user counts as percentages of the row count."""
    return profiling.key_uniqueness(shop_events(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data quality scorecard."""
    return profiling.quality_score(shop_events(spark, data_dir))


def daily_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily violations of each standard quality rule and check them against its tolerance."""
    return quality_rules.check_rules(shop_events(spark, data_dir))


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and share of each event type."""
    return profiling.value_distribution(shop_events(spark, data_dir), "event_type")


def brand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and share of each brand."""
    return profiling.value_distribution(shop_events(spark, data_dir), "brand")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent top-level categories."""
    return profiling.category_distribution(shop_events(spark, data_dir))


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the distributions of event types, brands and most frequent top-level categories."""
    return profiling.value_distributions(shop_events(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products, brands, users and sessions that account for at least 1% of traffic."""
    return sketches.heavy_hitters(shop_events(spark, data_dir))


def sample_records(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return five rows from a reproducible 1% sample."""
    return events.sample_records(shop_events(spark, data_dir), seed=seed)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the event history and the backfill."""
    return profiling.profile_drift(
        shop_events(spark, data_dir), backfill_events(spark, data_dir)
    )


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics, one per row."""
    return prices.price_summary(shop_events(spark, data_dir))


def price_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics with approximate quartiles from a sketch."""
    return prices.price_stats_approx(shop_events(spark, data_dir))


def price_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics with exact, interpolated quartiles."""
    return prices.price_stats_exact(shop_events(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per standard price band."""
    return prices.price_distribution(shop_events(spark, data_dir))


def price_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each category."""
    return prices.price_outliers_by_category(shop_events(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity intervals."""
    return prices.product_price_history(shop_events(spark, data_dir))
