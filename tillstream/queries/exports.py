"""Jobs that use the CSV export as their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.batch_reports import unpivot_reports, run_reports
from tillstream.jobs.csv_load import validate_and_load
from tillstream.jobs.profile import describe_tables, run_inferred_profile, run_profile
from tillstream.jobs.publishing import publish_export
from tillstream.jobs.reconcile import reconcile_paths
from tillstream.jobs.startup import run_startup
from tillstream.plans.scratch import scratch_folder
from tillstream.schema import EVENT_COLUMNS
from tillstream.sources import csv_export
from tillstream.sources.messages import decode_messages
from tillstream.sources.tables import read_table, export_path
from tillstream.sources.topics import FolderTopic


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from the CSV export using the reader shared by all jobs."""
    return csv_export.read_events_csv(spark, export_path(data_dir))


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five events in the export."""
    return csv_export.first_records(spark, export_path(data_dir))


def batch_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch analytics job and return its five saved reports in long format."""
    result = run_reports(spark, export_path(data_dir), scratch_folder(spark, "reports"))
    return unpivot_reports(result.tables)


def profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job and return the saved column profile."""
    result = run_profile(spark, export_path(data_dir), scratch_folder(spark, "profile"))
    return result.tables["column_profile"]


def inferred_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred schema and numeric statistics for each file."""
    return run_inferred_profile(
        spark, export_path(data_dir), scratch_folder(spark, "inferred")
    )


def describe_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-column counts, ranges and exact stats for the export and four other tables."""
    table_names = ("event_messages", "stored_brand_analytics", "orders", "lineitem")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    tables["csv_events"] = read_events_csv(spark, data_dir)
    return describe_tables(tables, scratch_folder(spark, "described"))


def startup_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling job, then the reports job, and return counts of their saved output."""
    return run_startup(spark, export_path(data_dir), scratch_folder(spark, "startup"))


def csv_validate_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines, quarantine invalid ones, and count validation results per file."""
    return validate_and_load(
        spark, export_path(data_dir), scratch_folder(spark, "load")
    )


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export to a file-backed topic, then read back and decode the messages."""
    output_dir = scratch_folder(spark, "publish")
    topic = FolderTopic(f"{output_dir}/topic")
    publish_export(spark, export_path(data_dir), topic, output_dir)
    messages = decode_messages(topic.read(spark))
    return messages.select(F.col("msg_key").cast("string"), *EVENT_COLUMNS)


def csv_to_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export through a topic and reconcile per-brand results with the batch pipeline."""
    return reconcile_paths(
        spark, export_path(data_dir), scratch_folder(spark, "reconciliation")
    )
