"""Upsert jobs for the two keyed serving tables: counts per window and the funnel per brand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.events import filter_non_empty
from tillstream.operators.reports import brand_funnel
from tillstream.sources.messages import decode_events
from tillstream.sources.serving import UpsertTable
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import run_streams
from tillstream.streaming.sinks import batch_sink
from tillstream.streaming.windows import WindowConfig, event_counts_table


def upsert_event_counts(
    spark: SparkSession,
    topic: Topic,
    output: str,
    initial: DataFrame | None = None,
    window_config: WindowConfig = WindowConfig(),
    every: str | None = None,
) -> UpsertTable:
    """Stream a topic into `<output>/window_counts`, seeding a new table with the `initial` rows."""
    table = _open_upsert_table(spark, f"{output}/window_counts", "row_key", initial)
    counts = event_counts_table(decode_events(topic.read_stream(spark)), window_config)
    run_streams(spark, batch_sink(counts, table), every=every)
    return table


def upsert_brand_analytics(
    events: DataFrame, output: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert the funnel of every non-empty brand into `<output>/brand_analytics`.

    Returns the table with each row's `outcome`: 'inserted', 'replaced' or 'kept'.
    """
    funnel = brand_funnel(filter_non_empty(events, "brand"))
    initial = funnel.limit(0) if initial is None else initial
    table = _open_upsert_table(
        events.sparkSession, f"{output}/brand_analytics", "brand", initial
    )
    existing = table.read().select("brand", F.lit(True).alias("stored"))
    incoming = table.delivered(table.write(funnel)).select(
        "brand", F.lit(True).alias("offered")
    )

    outcome = (
        F.when(F.isnull("offered"), "kept")
        .when(F.col("stored"), "replaced")
        .otherwise("inserted")
    )
    merged = (
        table.read().join(existing, "brand", "left").join(incoming, "brand", "left")
    )
    return merged.select(*funnel.columns, outcome.alias("outcome"))


def _open_upsert_table(
    spark: SparkSession, path: str, key: str, initial: DataFrame | None
) -> UpsertTable:
    table = UpsertTable(spark, path, [key])
    if initial is not None and not table.exists():
        table.write(initial, "initial")
    return table
