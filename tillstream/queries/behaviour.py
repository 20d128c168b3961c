"""Shopper behaviour queries: session analysis, user analysis and product affinity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs import summaries
from tillstream.jobs.experiments import run_experiments
from tillstream.operators import also_viewed, baskets, graphs, sessions, sketches, users
from tillstream.plans.scratch import scratch_folder
from tillstream.sources.tables import shop_events

SEGMENTATION_DAY = date(2024, 4, 1)
EXPERIMENTS = ("checkout", "ranking")
EXPERIMENTS_START = date(2024, 3, 4)


def session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user count, sessions per user, events per session and session conversion rate."""
    return sessions.session_metrics(shop_events(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's duration and time from first view to purchase."""
    return sessions.session_durations(shop_events(spark, data_dir))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily funnel of sessions that view, cart and purchase the same product in order."""
    return sessions.ordered_session_funnel(shop_events(spark, data_dir))


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step sequences that sessions follow and their frequencies."""
    return sessions.session_paths(shop_events(spark, data_dir))


def view_to_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchase, compute the buyer's prior views of the product and the time lag."""
    return users.view_to_purchase_lag(shop_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity and purchase retention for weekly cohorts of new users."""
    return users.cohort_retention(shop_events(spark, data_dir))


def user_value_segments(
    spark: SparkSession, data_dir: str, as_of: date = SEGMENTATION_DAY
) -> DataFrame:
    """Score buyers by recency, frequency and monetary value (RFM)."""
    return users.user_value_segments(shop_events(spark, data_dir), as_of)


def burst_activity_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bots and card testers: users with too many events or purchases per minute."""
    return users.burst_activity_users(shop_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily sketches."""
    output_dir = scratch_folder(spark, "active-users")
    return summaries.report_active_users(shop_events(spark, data_dir), output_dir)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of top-level categories."""
    return sketches.audience_overlap(shop_events(spark, data_dir))


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar products for each product, based on session co-views."""
    return also_viewed.also_viewed_products(shop_events(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products carted or purchased together."""
    return baskets.frequent_baskets(shop_events(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the product-to-product navigation graph."""
    return graphs.product_navigation_rank(shop_events(spark, data_dir))


def journey_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching a purchase from each product view or cart addition."""
    return graphs.journey_purchase_probability(shop_events(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users linked by shared sessions, such as households, shared devices or fraud rings."""
    return graphs.linked_user_groups(shop_events(spark, data_dir))


def experiment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each variant's conversion and revenue per user to the control in two experiments."""
    events = shop_events(spark, data_dir)
    output_dir = scratch_folder(spark, "experiments")
    return run_experiments(events, EXPERIMENTS, EXPERIMENTS_START, output_dir)
