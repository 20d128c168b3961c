"""Build, clean and backfill event archives partitioned by UTC date."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from tillstream.functions.measures import sum_columns
from tillstream.functions.prices import price_flag
from tillstream.functions.text import fill_missing_category
from tillstream.functions.time import parse_event_time, parse_time_any, utc_date
from tillstream.operators.cleaning import dedupe_events
from tillstream.operators.events import timestamped_events, with_timestamp
from tillstream.plans.parallel import run_in_parallel
from tillstream.plans.reshape import scalar_row_count
from tillstream.plans.scratch import materialize
from tillstream.schema import EVENT_COLUMNS, EVENT_SCHEMA
from tillstream.sources.files import save_table, write_partitioned

CLEAN_EVENTS = "clean_events"
UNTIMED_EVENTS = "untimed_events"
HISTORY = "history"
HISTORY_SCHEMA = StructType(
    [
        *EVENT_SCHEMA,
        StructField("event_timestamp", TimestampType()),
        StructField("event_date", DateType()),
    ]
)

_NON_TIME_COLUMNS = [name for name in EVENT_COLUMNS if name != "event_time"]


class CleanArchiveResult(NamedTuple):
    """The cleaned archive and the row counts that reconcile it with the input."""

    archive: DataFrame
    read: int
    removed: int
    quarantined: int
    archived: int


def write_history(events: DataFrame, root: str) -> None:
    """Overwrite `<root>/history` with the raw events. Unparseable timestamps get a null date."""
    rows = with_timestamp(events.select(*EVENT_COLUMNS)).withColumn(
        "event_date", utc_date()
    )
    write_partitioned(rows, root, HISTORY, "event_date", replace="all")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Read the event history, including `event_timestamp` and `event_date`."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/{HISTORY}")


def collect_distinct_dates(rows: DataFrame) -> list[str | None]:
    """Collect the distinct event dates as strings, since Python dates do not support year 0.

    Dates have low cardinality, so they are safe to collect to the driver.
    """
    return [
        day
        for (day,) in rows.select(F.col("event_date").cast("string"))
        .distinct()
        .collect()
    ]


def date_partition_filter(dates: Sequence[str | None]) -> Column:
    """Return a partition-pruning filter for the given dates."""
    date_col = F.col("event_date").cast("string")
    is_selected = date_col.isin([day for day in dates if day])
    return is_selected | date_col.isNull() if None in dates else is_selected


def count_rows_per_day(history: DataFrame, name: str) -> DataFrame:
    """Count rows per date into the column `name`, without scanning any data columns."""
    return history.groupBy("event_date").agg(F.count("*").alias(name))


def combine_daily_metrics(
    metrics: Sequence[str], first: DataFrame, *others: DataFrame
) -> DataFrame:
    """Sum metrics from several DataFrames into one row per date, with 0 for missing metrics."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first.groupBy("event_date").agg(*sum_columns(*metrics))


def build_clean_archive(events: DataFrame, output: str) -> CleanArchiveResult:
    """Overwrite `<output>/clean_events` with the cleaned events, partitioned by date.

    Deduplicates events, parses timestamps, fills missing categories and flags prices.
    Rows without a valid timestamp are quarantined in `<output>/untimed_events`.
    """
    cleaned = (
        timestamped_events(dedupe_events(events))
        .withColumns(
            {"category_code": fill_missing_category(), "price_flag": price_flag()}
        )
        .select("event_date", "event_timestamp", *_NON_TIME_COLUMNS, "price_flag")
    )
    untimed = dedupe_events(events.filter(parse_event_time().isNull()))
    _, quarantine = run_in_parallel(
        events.sparkSession,
        lambda: write_partitioned(
            cleaned, output, CLEAN_EVENTS, "event_date", replace="all"
        ),
        lambda: save_table(untimed, output, UNTIMED_EVENTS),
    )
    stored = events.sparkSession.read.schema(cleaned.schema).parquet(
        f"{output}/{CLEAN_EVENTS}"
    )
    archive = stored.select(*cleaned.columns)
    counts = events.agg(F.count("*")).select(
        "*", scalar_row_count(quarantine), scalar_row_count(archive)
    )
    read_count, quarantined_count, archived_count = counts.first()
    removed_count = read_count - quarantined_count - archived_count
    print(
        f"Read {read_count:,} rows: removed {removed_count:,}, "
        f"quarantined {quarantined_count:,}, archived {archived_count:,}"
    )
    return CleanArchiveResult(
        archive, read_count, removed_count, quarantined_count, archived_count
    )


def merge_backfill(delivery: DataFrame, root: str, name: str = "backfill") -> DataFrame:
    """Append late-arriving events missing from the history and return daily audit counts.

    Events are deduplicated on the parsed timestamp and all non-time columns. Only the date
    partitions in the delivery are scanned, and existing files are never modified. The merge is
    idempotent, even after an interrupted run. Rows with an unparseable timestamp are quarantined
    in `<root>/backfill_quarantine/<name>`.
    """
    spark = delivery.sparkSession
    history = read_history(spark, root)
    timestamp = parse_time_any("event_time")
    incoming = timestamped_events(delivery, timestamp)
    dates, counts_before, _ = run_in_parallel(
        spark,
        lambda: collect_distinct_dates(incoming),
        lambda: materialize(count_rows_per_day(history, "rows_before")),
        lambda: save_table(
            delivery.filter(timestamp.isNull()), f"{root}/backfill_quarantine", name
        ),
    )

    # groupBy is null-safe and NaN-safe, and combines duplicates before the shuffle.
    dedupe_keys = ["event_date", "event_timestamp", *_NON_TIME_COLUMNS]
    # Null out `event_time` on existing rows to distinguish them from incoming rows.
    existing = history.filter(date_partition_filter(dates)).select(
        *dedupe_keys, F.lit(None).alias("event_time")
    )
    events = materialize(
        incoming.select(*dedupe_keys, "event_time")
        .union(existing)
        .groupBy(*dedupe_keys)
        .agg(
            F.min("event_time").alias("event_time"),
            F.count("event_time").alias("offered"),
            F.bool_and(F.isnotnull("event_time")).cast("bigint").alias("inserted"),
        )
        .filter(F.col("offered") > 0)
    )
    new_events = events.filter("inserted = 1").select(*HISTORY_SCHEMA.names)
    write_partitioned(new_events, root, HISTORY, "event_date", replace="nothing")

    return combine_daily_metrics(
        ("rows_before", "offered", "inserted", "rows_after"),
        counts_before,
        events.select("event_date", "offered", "inserted"),
        count_rows_per_day(read_history(spark, root), "rows_after"),
    )
