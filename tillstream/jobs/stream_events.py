"""Append-only streams that write messages, alerts and links exactly once, even across restarts."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.events import with_timestamp
from tillstream.plans.parallel import map_in_parallel
from tillstream.plans.reshape import constant_frame
from tillstream.plans.scratch import cached
from tillstream.sources.files import exists, load_or_create_table, table_path
from tillstream.sources.messages import MESSAGE_FIELDS, decode_events, decode_messages
from tillstream.sources.topics import Topic
from tillstream.streaming import patterns
from tillstream.streaming.runner import run_streams
from tillstream.streaming.sinks import callback_sink, parquet_sink

MESSAGES = "messages"
REJECTED_MESSAGES = "rejected_messages"


def archive_messages(
    spark: SparkSession, topic: Topic, output: str, every: str | None = None
) -> DataFrame:
    """Archive every message once, partitioned by micro-batch, and return all with their `status`.

    `<output>/messages` is the typed archive of 'ok' messages. `<output>/rejected_messages` holds
    the 'undecodable' and 'bad_time' messages with their raw bytes. Both are plain Parquet, so rows
    can be deleted from them.
    """
    status = (
        F.when(~F.col("decodable"), "undecodable")
        .when(F.isnull("event_timestamp"), "bad_time")
        .otherwise("ok")
    )
    raw_columns = (
        F.when(F.isnull("event_timestamp"), F.col(name)).alias(name)
        for name in ("msg_key", "msg_value")
    )
    messages = with_timestamp(decode_messages(topic.read_stream(spark))).select(
        "partition_id",
        "msg_offset",
        status.alias("status"),
        *MESSAGE_FIELDS,
        "event_timestamp",
        *raw_columns,
    )
    routes = {
        table_path(output, MESSAGES): "status = 'ok'",
        table_path(output, REJECTED_MESSAGES): "status != 'ok'",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write(path: str) -> None:
            batch_df.filter(routes[path]).write.mode("overwrite").parquet(
                f"{path}/delivery={batch_id}"
            )

        with cached(batch_df):
            map_in_parallel(batch_df.sparkSession, write, routes)

    checkpoint_path = f"{output}/messages_progress"
    if not exists(spark, checkpoint_path) and any(
        exists(spark, path) for path in routes
    ):
        raise RuntimeError(f"The archive in {output} has lost its stream's progress")
    run_streams(
        spark, callback_sink(messages, process_batch, checkpoint_path), every=every
    )
    reader = spark.read.schema(messages.schema.toDDL()).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(*(path for path in routes if exists(spark, path)))


def alert_abandoned_carts(
    spark: SparkSession, topic: Topic, output: str, every: str | None = None
) -> DataFrame:
    """Append one alert per abandoned add-to-cart event to `<output>/abandoned_carts`."""
    alerts = patterns.detect_abandoned_carts(decode_events(topic.read_stream(spark)))
    return _append_to_parquet(
        alerts, f"{output}/abandoned_carts", every, waits_for_time=True
    )


def link_purchases(
    spark: SparkSession,
    topic: Topic,
    output: str,
    every: str | None = None,
    shards: int = patterns.NUM_SHARDS,
) -> DataFrame:
    """Join each purchase to its preceding views and append it to `<output>/viewed_purchases`.

    A user's views of one product are spread over `shards` tasks. The streaming state layout depends
    on the shard count, so the first run's value is saved and reused by all later runs.
    """
    requested_layout = constant_frame(spark, [{"shards": shards}])
    layout = load_or_create_table(
        spark, lambda: requested_layout, output, "viewed_purchases_layout"
    )
    events = decode_events(topic.read_stream(spark))
    viewed_purchases = patterns.join_purchases_to_views(
        events, shards=layout.first().shards
    )
    return _append_to_parquet(viewed_purchases, f"{output}/viewed_purchases", every)


def _append_to_parquet(
    df: DataFrame, path: str, every: str | None, **sink_options: Any
) -> DataFrame:
    spark = df.sparkSession
    run_streams(spark, parquet_sink(df, path, **sink_options), every=every)
    return spark.read.schema(df.schema.toDDL()).parquet(path).select(*df.columns)
