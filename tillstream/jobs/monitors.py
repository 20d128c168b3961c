"""Streaming jobs that each maintain one table backing a live view."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.messages import decode_events, decode_messages
from tillstream.sources.serving import (
    AppendTable,
    CounterTable,
    SummaryTable,
    UpsertTable,
)
from tillstream.sources.topics import Topic
from tillstream.streaming import live, patterns, windows
from tillstream.streaming.runner import run_streams
from tillstream.streaming.sinks import StreamOutput, Transform, batch_sink


@dataclass(frozen=True)
class Monitor:
    """Defines how messages are written to the table `<output>/<name>`, and how it is read.

    `on_stream` transforms the messages and may be stateful. `per_delivery` then aggregates each
    micro-batch independently. `view` applies operations that streaming does not support, such as
    ranking the stored rows.
    """

    name: str
    open_table: Callable[[SparkSession, str], AppendTable]
    on_stream: Transform
    per_delivery: Transform | None = None
    view: Transform | None = None

    def table(self, spark: SparkSession, output: str) -> AppendTable:
        """Open the monitor's output table."""
        return self.open_table(spark, f"{output}/{self.name}")

    def stream(self, topic: Topic, table: AppendTable) -> StreamOutput:
        """Build the stream that writes to the table, without starting it."""
        return batch_sink(
            self.on_stream(topic.read_stream(table.spark)), table, self.per_delivery
        )

    def run(
        self, spark: SparkSession, topic: Topic, output: str, every: str | None = None
    ) -> DataFrame:
        """Run the stream from the last checkpoint and return the view."""
        table = self.table(spark, output)
        run_streams(spark, self.stream(topic, table), every=every)
        return self.read(table)

    def read(self, table: AppendTable) -> DataFrame:
        """Return the current view. Any session can read it while the stream runs."""
        return self.view(table.read()) if self.view else table.read()


# Arrival-time metrics are stateless: each micro-batch's aggregates are added to the table. They
# therefore need no watermark, and the results do not depend on micro-batch boundaries.
DASHBOARD = Monitor(
    "live_counts",
    partial(CounterTable, key=["bucket"]),
    on_stream=lambda messages: decode_events(messages, ["event_type"]),
    per_delivery=live.live_counts,
    view=live.dashboard_feed,
)
SPIKES = Monitor(
    "minute_counts",
    partial(CounterTable, key=["minute_start"]),
    on_stream=lambda messages: decode_events(messages, ["event_type"]),
    per_delivery=live.minute_counts,
    view=live.traffic_spikes,
)
LATENCY = Monitor(
    "latency",
    partial(SummaryTable, merge=live.merge_latencies),
    on_stream=lambda messages: decode_messages(messages, ["produced_at"]),
    per_delivery=live.latency_summaries,
    view=live.latency_by_minute,
)

TRENDS = Monitor(
    "product_demand",
    partial(UpsertTable, key=["window_start", "product_id"]),
    on_stream=lambda messages: live.product_demand(decode_events(messages)),
    view=live.trending_products,
)
AUDIENCE = Monitor(
    "brand_audience",
    partial(UpsertTable, key=["window_start", "brand", "event_type", "shard"]),
    on_stream=lambda messages: windows.brand_audience_shards(
        decode_events(messages), windows.WindowConfig(time_column="appended_at")
    ),
    view=windows.brand_audience,
)
VISITS = Monitor(
    "activity",
    partial(UpsertTable, key=["window_start", "user_id"]),
    on_stream=lambda messages: patterns.aggregate_activity_slices(
        decode_events(messages)
    ),
    view=patterns.visits,
)
DISTINCT_EVENTS = Monitor(
    "distinct_events",
    AppendTable,
    on_stream=lambda messages: patterns.deduplicate_events(decode_events(messages)),
)
