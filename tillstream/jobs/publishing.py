"""Jobs that write to a topic: events from a CSV export, and windowed counts from the stream."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import evaluate_once
from tillstream.functions.prices import finite_or_null
from tillstream.plans.parallel import run_in_parallel
from tillstream.plans.ranking import top_k_per_group
from tillstream.plans.scratch import cached
from tillstream.sources.csv_export import read_events_csv
from tillstream.sources.files import save_table
from tillstream.sources.messages import decode_events, encode_events, to_json_bytes
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import run_streams
from tillstream.streaming.sinks import callback_sink
from tillstream.streaming.windows import WindowConfig, windowed_event_counts

_METRIC_PAYLOAD_SCHEMA = (
    "window_start timestamp, window_end timestamp, event_type string, event_count bigint, "
    "total_value double, avg_price double, revision bigint"
)


class PublishResult(NamedTuple):
    """Counts of events sent, and of events rejected for lacking a finite price."""

    sent: int
    rejected: int


def publish_events(
    events: DataFrame, topic: Topic, output: str, key: str = "event_type"
) -> PublishResult:
    """Publish every event with a finite price once, and write the rest to `<output>/rejected`."""
    has_finite_price = finite_or_null().isNotNull()
    counts, _ = run_in_parallel(
        events.sparkSession,
        lambda: events.agg(
            F.count_if(has_finite_price), F.count_if(~has_finite_price)
        ).first(),
        lambda: save_table(events.filter(~has_finite_price), output, "rejected"),
    )
    # Publish last, because it is the only step that is not idempotent.
    topic.publish(encode_events(events.filter(has_finite_price), key))
    return PublishResult(*counts)


def publish_export(
    spark: SparkSession,
    dataset: str,
    topic: Topic,
    output: str,
    key: str = "event_type",
) -> PublishResult:
    """Publish a CSV export and print the sent and rejected counts."""
    with cached(read_events_csv(spark, dataset)) as events:
        result = publish_events(events, topic, output, key)
    print(f"Sent {result.sent:,} events, rejected {result.rejected:,}")
    return result


def publish_metrics(
    spark: SparkSession,
    topic: Topic,
    metrics_topic: Topic,
    output: str,
    window_config: WindowConfig = WindowConfig(),
    every: str | None = None,
) -> None:
    """Publish each new or updated count per window and event type.

    The message key identifies the group. The value's `revision` increases with each micro-batch, so
    a consumer can find the latest regardless of arrival order, and replaying a micro-batch is safe.
    """

    def publish_batch(counts: DataFrame, batch_id: int) -> None:
        key = to_json_bytes(F.struct("window_start", "event_type"))
        value = to_json_bytes(
            F.struct(*counts.columns, F.lit(batch_id).alias("revision"))
        )
        metrics_topic.publish(
            counts.select(key.alias("msg_key"), value.alias("msg_value"))
        )

    counts = windowed_event_counts(
        decode_events(topic.read_stream(spark)), window_config
    )
    run_streams(
        spark,
        callback_sink(counts, publish_batch, f"{output}/metrics_progress"),
        every=every,
    )


def get_latest_metrics(messages: DataFrame) -> DataFrame:
    """Decode messages from the metrics topic and return the latest revision for each key."""
    value = evaluate_once(
        F.from_json(F.col("msg_value").cast("string"), _METRIC_PAYLOAD_SCHEMA)
    )
    decoded = messages.withColumn("value", value).select(
        "value.*", F.col("msg_key").cast("string")
    )
    return top_k_per_group(decoded, ["msg_key"], [F.desc("revision")], 1).drop(
        "revision", "place"
    )
