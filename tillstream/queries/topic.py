"""Batch queries over the recorded event topic: audits and recomputed streaming metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators import topic_health
from tillstream.sources import messages
from tillstream.sources.tables import event_topic
from tillstream.streaming import live, windows


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic messages into events, keeping their partition and offset."""
    return messages.decode_events(event_topic(data_dir).read(spark))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing messages, undecodable messages and load per partition."""
    return topic_health.offset_audit(event_topic(data_dir).read(spark))


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events at risk of being dropped under each candidate watermark delay."""
    return topic_health.lateness_profile(event_topic(data_dir).read(spark))


def windowed_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and prices by 2-second window and event type."""
    return windows.windowed_event_counts(decode_events(spark, data_dir))


def windowed_brand_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and prices by 2-second window, brand and event type."""
    return windows.windowed_brand_metrics(decode_events(spark, data_dir))


def windowed_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, views and purchases by 2-second window and top-level category."""
    return windows.windowed_category_metrics(decode_events(spark, data_dir))


def event_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows of the per-window serving table."""
    return windows.event_counts_table(decode_events(spark, data_dir))


def live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart additions and purchases per non-empty 1-second bucket."""
    return live.live_counts(decode_events(spark, data_dir))


def recent_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for the latest 100 non-empty 1-second buckets in chronological order."""
    return live.recent_buckets(live_counts(spark, data_dir))


def live_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals over the latest 100 non-empty 1-second buckets."""
    return live.live_totals(live_counts(spark, data_dir))
