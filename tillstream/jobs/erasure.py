"""Apply user erasure requests to the event history and its derived stores.

An interrupted run never loses other users' rows, and rerunning the job completes the erasure.
Do not run it concurrently with jobs that write to the same stores.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import coalesce_zero, total
from tillstream.jobs import archive
from tillstream.jobs.archive import (
    read_history,
    count_rows_per_day,
    combine_daily_metrics,
)
from tillstream.jobs.stream_events import MESSAGES, REJECTED_MESSAGES
from tillstream.jobs.summaries import SAMPLE_TABLE
from tillstream.models.recommendations import RECOMMENDATIONS
from tillstream.operators.events import filter_non_empty
from tillstream.plans.parallel import map_in_parallel, run_in_parallel
from tillstream.plans.reshape import constant_frame
from tillstream.plans.scratch import materialize, stage
from tillstream.sources.formats import FILE_FORMATS, export_name
from tillstream.sources.serving import AppendTable
from tillstream.sources.stores import Store

RECEIPTS = "erasure_receipts"

HISTORY_STORE = Store(archive.HISTORY, partition="event_date")
DERIVED_STORES = {
    "clean_archive": Store(archive.CLEAN_EVENTS, partition="event_date"),
    "clean_quarantine": Store(archive.UNTIMED_EVENTS),
    **{
        f"export_{kind}": Store(export_name(kind), file_format=kind)
        for kind in FILE_FORMATS
    },
    "topic_archive": Store(MESSAGES, partition="delivery", partition_type="bigint"),
    "topic_rejects": Store(
        REJECTED_MESSAGES, partition="delivery", partition_type="bigint"
    ),
    "recommendations": Store(RECOMMENDATIONS),
    "sample": Store(SAMPLE_TABLE),
}
_AUDIT_COLUMNS = ("rows_before", "erased", "erased_users", "rows_after")


def erase_users(requests: DataFrame, root: str) -> DataFrame:
    """Delete the requesting users' events from `<root>/history` and return daily audit counts.

    Only affected date partitions are rewritten. Each request gets one receipt in
    `<root>/erasure_receipts`, written before the delete so its count survives a failure and retry.
    """
    spark = requests.sparkSession
    users = _get_requesting_users(requests)
    HISTORY_STORE.finish_replacing(spark, root)
    history = read_history(spark, root)
    user_row_counts = _count_user_rows(HISTORY_STORE, history, users)

    erased_counts = user_row_counts.groupBy("event_date").agg(
        F.sum("count").alias("erased"), F.count("*").alias("erased_users")
    )
    counts_before = count_rows_per_day(history, "rows_before")
    daily_counts, _ = run_in_parallel(
        spark,
        lambda: materialize(
            combine_daily_metrics(_AUDIT_COLUMNS[:3], counts_before, erased_counts)
        ),
        lambda: _write_receipts(
            requests, user_row_counts, AppendTable(spark, f"{root}/{RECEIPTS}")
        ),
    )
    _delete_user_rows(HISTORY_STORE, root, history, users, user_row_counts)

    counts_after = count_rows_per_day(read_history(spark, root), "rows_after")
    return combine_daily_metrics(
        ("rows_before", "erased", "rows_after", "erased_users"),
        daily_counts,
        counts_after,
    )


def erase_from_stores(
    requests: DataFrame, root: str, stores: Mapping[str, Store] = DERIVED_STORES
) -> DataFrame:
    """Delete the requesting users' rows from each store under `root` and return its audit counts.

    A missing store is treated as empty. Undecodable messages have no user ID and are retained.
    """
    spark = requests.sparkSession
    users = _get_requesting_users(requests)

    def erase_from_store(name: str) -> DataFrame:
        store, audit_values = stores[name], [0] * len(_AUDIT_COLUMNS)
        store.finish_replacing(spark, root)
        if store.has_files(spark, root):
            df = store.read(spark, root)
            user_row_counts = _count_user_rows(store, df, users)
            rows_before = df.count()
            erased_counts = user_row_counts.agg(
                total("count"), F.count_distinct("user_id")
            )
            _delete_user_rows(store, root, df, users, user_row_counts)
            rows_after = (
                store.read(spark, root).count() if store.has_files(spark, root) else 0
            )
            audit_values = [rows_before, *erased_counts.first(), rows_after]
        counts = {
            column: F.lit(count).cast("bigint")
            for column, count in zip(_AUDIT_COLUMNS, audit_values)
        }
        return constant_frame(spark, [{"store_name": name, **counts}])

    return reduce(DataFrame.union, map_in_parallel(spark, erase_from_store, stores))


def _get_requesting_users(requests: DataFrame) -> DataFrame:
    return stage(filter_non_empty(requests, "user_id").select("user_id").distinct())


def _partition_value(store: Store) -> Column:
    return (F.col(store.partition) if store.partition else F.lit(None)).cast("string")


def _count_user_rows(store: Store, df: DataFrame, users: DataFrame) -> DataFrame:
    """Count rows per requesting user and store partition."""
    keys = filter(None, ["user_id", store.partition])
    return materialize(df.join(users, "user_id", "semi").groupBy(*keys).count())


def _delete_user_rows(
    store: Store, root: str, df: DataFrame, users: DataFrame, user_row_counts: DataFrame
) -> None:
    partition_col = _partition_value(store)
    affected_partitions = user_row_counts.select(partition_col).distinct()
    if partition_values := [value for (value,) in affected_partitions.collect()]:
        is_affected = partition_col.isin(partition_values) | (
            partition_col.isNull() & F.lit(None in partition_values)
        )
        retained_df = df.filter(is_affected).join(users, "user_id", "anti")
        store.replace(root, retained_df.select(*df.columns), affected_partitions)


def _write_receipts(
    requests: DataFrame, user_row_counts: DataFrame, receipts: AppendTable
) -> None:
    if receipts.exists():
        requests = requests.join(receipts.read(), "request_id", "anti")
        if requests.isEmpty():
            return
    user_totals = user_row_counts.groupBy("user_id").agg(F.sum("count").alias("events"))
    requests_with_counts = requests.join(user_totals, "user_id", "left")
    receipts.write(
        requests_with_counts.select(
            *requests.columns, coalesce_zero("events").alias("events_erased")
        )
    )
