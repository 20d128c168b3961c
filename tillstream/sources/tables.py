"""Readers for the shop's Parquet tables, at `<data_dir>/<name>.parquet` (a file or a directory).

Explicit schemas avoid a schema inference job that would read Parquet footers before every query.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.schema import EVENT_SCHEMA
from tillstream.sources.topics import FolderTopic


def _table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(_table_path(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir`, inferring its schema."""
    return spark.read.parquet(_table_path(data_dir, table))


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event history: one row per user action, unordered and with no primary key."""
    return _read(spark, data_dir, "shop_events", EVENT_SCHEMA)


def backfill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read late-arriving events from legacy exporters, which use mixed timestamp formats."""
    return _read(spark, data_dir, "backfill_events", EVENT_SCHEMA)


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read users' requests to have their events deleted."""
    schema = "request_id bigint, user_id string, requested_at timestamp"
    return _read(spark, data_dir, "erasure_requests", schema)


def stored_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-window serving table written by a previous run."""
    schema = "row_key string, views bigint, carts bigint, purchases bigint, total_value double"
    return _read(spark, data_dir, "stored_event_counts", schema)


def stored_brand_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-brand serving table written by a previous run."""
    schema = (
        "brand string, views bigint, carts bigint, purchases bigint, revenue double, "
        "view_to_cart_rate double, view_to_purchase_rate double"
    )
    return _read(spark, data_dir, "stored_brand_analytics", schema)


def export_path(data_dir: str) -> str:
    """Return the path of the CSV export, which is stored as a table of numbered lines."""
    return _table_path(data_dir, "event_csv_lines")


def event_topic(data_dir: str) -> FolderTopic:
    """Return the file-backed topic of recorded event messages."""
    return FolderTopic(_table_path(data_dir, "event_messages"))
