"""Reconcile the end-to-end streaming path (CSV, topic, stream, table) against the batch path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.measures import event_count, revenue, sum_columns
from tillstream.functions.prices import finite_or_null
from tillstream.functions.text import empty_as_null
from tillstream.jobs.results import ReconciliationError
from tillstream.operators.events import with_timestamp
from tillstream.plans.parallel import run_in_parallel
from tillstream.plans.scratch import cached, materialize, scratch_folder
from tillstream.sources.csv_export import read_events_csv
from tillstream.sources.files import save_table
from tillstream.sources.messages import decode_events, encode_events
from tillstream.sources.serving import UpsertTable
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.runner import run_streams
from tillstream.streaming.sinks import batch_sink
from tillstream.streaming.windows import WindowConfig

_RECONCILIATION_COLUMNS = (
    "batch_events",
    "unsent",
    "untimed",
    "stream_events",
    "batch_revenue",
    "stream_revenue",
)


def reconcile_paths(spark: SparkSession, dataset: str, output: str) -> DataFrame:
    """Run an export through both paths and save a reconciliation report by brand.

    The job fails unless every event is unsent (no finite price), untimed (no parseable timestamp)
    or in a stored window. Each run uses a new topic and window table, so reruns never double-count.
    """
    with cached(read_events_csv(spark, dataset)) as events:
        batch_totals, stream_totals = run_in_parallel(
            spark,
            lambda: materialize(_compute_batch_totals(events)),
            lambda: _compute_stream_totals(events),
        )
    combined = batch_totals.unionByName(stream_totals, allowMissingColumns=True)
    report = save_table(
        combined.groupBy("brand").agg(*sum_columns(*_RECONCILIATION_COLUMNS)),
        output,
        "reconciliation",
    )

    mismatches = report.filter("batch_events <> unsent + untimed + stream_events").take(
        5
    )
    if mismatches:
        raise ReconciliationError(
            f"Events were lost or counted twice, for example: {mismatches}"
        )
    return report


def _compute_batch_totals(events: DataFrame) -> DataFrame:
    is_sent = finite_or_null().isNotNull()
    return (
        with_timestamp(events)
        .groupBy("brand")
        .agg(
            F.count("*").alias("batch_events"),
            F.count_if(~is_sent).alias("unsent"),
            F.count_if(is_sent & F.isnull("event_timestamp")).alias("untimed"),
            revenue().alias("batch_revenue"),
        )
    )


def _compute_stream_totals(events: DataFrame) -> DataFrame:
    spark = events.sparkSession
    folder = scratch_folder(spark, "reconcile")
    topic = FolderTopic(f"{folder}/topic")
    topic.publish(encode_events(events.filter(finite_or_null().isNotNull())))

    table = UpsertTable(spark, f"{folder}/brand_windows", ["window_start", "brand"])
    decoded = decode_events(topic.read_stream(spark))
    windowed_totals = WindowConfig().aggregate(
        decoded, ["brand"], [event_count(), revenue()]
    )
    run_streams(spark, batch_sink(windowed_totals, table))
    return table.read().select(
        empty_as_null("brand").alias("brand"),
        F.col("event_count").alias("stream_events"),
        F.col("revenue").alias("stream_revenue"),
    )
