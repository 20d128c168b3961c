"""Queries for cleaning the event history and maintaining its archives and derived tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.time import parse_event_time
from tillstream.jobs import archive, erasure
from tillstream.jobs.daily_brands import DailyBrandSummary
from tillstream.jobs.export import export_events
from tillstream.jobs.serving import upsert_brand_analytics
from tillstream.jobs.stream_events import archive_messages
from tillstream.jobs.summaries import report_from_sample
from tillstream.models.recommendations import recommend_as_of
from tillstream.operators import cleaning
from tillstream.plans.parallel import run_in_parallel
from tillstream.plans.scratch import scratch_folder
from tillstream.queries.predictions import CUTOFF
from tillstream.sources import tables
from tillstream.sources.tables import backfill_events, shop_events


def parse_times_any_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct timestamp string in the backfill and report the matching format."""
    return cleaning.parse_distinct_times(backfill_events(spark, data_dir))


def fill_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events, filling missing categories with 'uncategorized'."""
    return cleaning.fill_category(shop_events(spark, data_dir))


def flag_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a missing or implausible price."""
    return cleaning.flag_prices(shop_events(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that were recorded more than once."""
    return cleaning.duplicate_events(shop_events(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event history."""
    return cleaning.dedupe_events(shop_events(spark, data_dir))


def clean_events_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned archive, partitioned by day, and read it back."""
    output_dir = scratch_folder(spark, "clean")
    return archive.build_clean_archive(shop_events(spark, data_dir), output_dir).archive


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive events with valid timestamps, merge the backfill, and return daily audit counts."""
    root = scratch_folder(spark, "backfill")
    archive.write_history(
        shop_events(spark, data_dir).filter(parse_event_time().isNotNull()), root
    )
    return archive.merge_backfill(backfill_events(spark, data_dir), root)


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event history, apply erasure requests, and return daily audit counts."""
    root = scratch_folder(spark, "erasure")
    archive.write_history(shop_events(spark, data_dir), root)
    return erasure.erase_users(tables.erasure_requests(spark, data_dir), root)


def erasure_cascade_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the derived data stores, apply erasure requests to each, and return audit counts."""
    events = shop_events(spark, data_dir)
    root = scratch_folder(spark, "cascade")
    run_in_parallel(
        spark,
        lambda: archive.build_clean_archive(events, root),
        lambda: export_events(events, root),
        lambda: archive_messages(spark, tables.event_topic(data_dir), root),
        lambda: recommend_as_of(events, CUTOFF, root),
        lambda: report_from_sample(events, root),
    )
    audit_df = erasure.erase_from_stores(tables.erasure_requests(spark, data_dir), root)
    # Erasure also covers the sample, but its counts depend on which rows were sampled.
    return audit_df.filter("store_name != 'sample'")


def archive_format_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as Parquet, ORC, JSON and CSV, then read it back and return totals."""
    return export_events(shop_events(spark, data_dir), scratch_folder(spark, "export"))


def daily_brand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history by day and brand, then load the CSV export in two incremental runs."""
    output_dir = scratch_folder(spark, "daily-brands")
    csv_path = tables.export_path(data_dir)
    summary = DailyBrandSummary(spark, output_dir)
    summary.add_history(shop_events(spark, data_dir))
    summary.add_next_files(csv_path, 1)
    summary.add_new_files(csv_path)
    return summary.read()


def brand_analytics_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the historical brand funnel into the per-brand serving table and return the table."""
    existing_df = tables.stored_brand_analytics(spark, data_dir)
    output_dir = scratch_folder(spark, "serving")
    return upsert_brand_analytics(shop_events(spark, data_dir), output_dir, existing_df)
