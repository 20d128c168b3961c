"""A daily brand funnel over historical and live events, using a lambda architecture.

The speed layer counts every streamed event immediately, including duplicates. A periodic batch run
reprocesses the messages up to an arrival-time cutoff, and adds only the events missing from the
batch layer. Events need a parseable timestamp, and empty strings are treated as null throughout.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.measures import STEP_COLUMNS, funnel_measures, sum_columns
from tillstream.functions.text import empty_as_null
from tillstream.functions.time import MINUTE, period_index
from tillstream.jobs.monitors import Monitor
from tillstream.operators.events import timestamped_events
from tillstream.plans.reshape import constant_frame, scalar_aggregate
from tillstream.plans.scratch import stage
from tillstream.plans.slices import aggregate_in_slices
from tillstream.schema import EVENT_COLUMNS, TEXT_COLUMNS
from tillstream.sources.messages import decode_events
from tillstream.sources.serving import AppendTable, CounterTable
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import run_streams

_HISTORY, _TAKEOVER = "history", "until-"
_DEDUP_KEYS = [
    "event_date",
    "second",
    *(name for name in EVENT_COLUMNS if name != "event_time"),
]
_GROUP_KEYS = ["event_date", "brand"]


def _normalise_events(events: DataFrame) -> DataFrame:
    return timestamped_events(events).withColumns(
        {name: empty_as_null(name) for name in TEXT_COLUMNS}
    )


def _minute_to_timestamp(minute: int) -> Column:
    return F.timestamp_seconds(F.lit(minute * MINUTE))


def _aggregate_by_arrival_minute(events: DataFrame) -> DataFrame:
    minute = period_index(F.unix_seconds("appended_at"), MINUTE).alias("minute")
    return events.groupBy(minute, *_GROUP_KEYS).agg(*funnel_measures())


_SPEED_LAYER = Monitor(
    "speed_counts",
    partial(CounterTable, key=["minute", *_GROUP_KEYS]),
    on_stream=lambda messages: _normalise_events(decode_events(messages)),
    per_delivery=_aggregate_by_arrival_minute,
)


class LayeredFunnel:
    """The batch and speed layers under `<output>/layers`, and the serving view over their counts.

    The batch counts are written together with the cutoff minute up to which they replace the speed
    counts. The view therefore updates atomically, and an interrupted batch run leaves it unchanged.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark, folder = spark, f"{output}/layers"
        self._events = AppendTable(spark, f"{folder}/batch_events")
        self._batch = CounterTable(
            spark, f"{folder}/batch_counts", ["taken_until", *_GROUP_KEYS]
        )
        self._speed = _SPEED_LAYER.table(spark, folder)

    def load_history(self, events: DataFrame) -> None:
        """Backfill the batch layer with these events, keeping duplicates, unless already loaded."""
        self._store(_normalise_events(events), _HISTORY)

    def stream(self, topic: Topic, every: str | None = None) -> None:
        """Count the topic's events in the speed layer, resuming from the last checkpoint."""
        run_streams(self._spark, _SPEED_LAYER.stream(topic, self._speed), every=every)

    def take_over(self, topic: Topic, until: datetime) -> None:
        """Merge the messages appended before the minute of `until` into the batch layer."""
        cutoff_minute = int(until.timestamp() // MINUTE)
        arrival_time = F.col("appended_at")
        messages = topic.read(self._spark).filter(
            arrival_time < _minute_to_timestamp(cutoff_minute)
        )
        if (
            last_cutoff := self._batch.read().agg(F.max("taken_until")).first()[0]
        ) is not None:
            messages = messages.filter(
                arrival_time >= _minute_to_timestamp(last_cutoff)
            )
        decoded = _normalise_events(decode_events(messages))
        incoming = stage(decoded.select(*_DEDUP_KEYS, F.lit(True).alias("new")))
        days = incoming.select(F.unix_date("event_date")).distinct().collect()
        date_filter = F.col("event_date").isin(
            [F.date_from_unix_date(F.lit(n)) for (n,) in days]
        )
        existing = (
            self._events.read().filter(date_filter).withColumn("new", F.lit(False))
        )
        # Grouping treats null as equal to null and NaN as equal to NaN.
        is_new = F.bool_and("new").alias("new")
        events = aggregate_in_slices(
            incoming.unionByName(existing), _DEDUP_KEYS, is_new
        )
        self._store(events.filter("new"), f"{_TAKEOVER}{cutoff_minute}")

    def view(self) -> DataFrame:
        """Return each layer's event count and the combined funnel, per UTC day and brand."""
        batch_counts = self._batch.read()
        rows = batch_counts.filter(F.isnull("taken_until")).withColumn(
            "is_batch", F.lit(True)
        )
        if self._speed.exists():
            is_superseded = F.col("minute") < scalar_aggregate(
                batch_counts, F.max("taken_until")
            )
            speed_counts = self._speed.read().filter(~is_superseded.eqNullSafe(True))
            rows = rows.unionByName(speed_counts, allowMissingColumns=True)
        count = F.col("event_count")
        is_batch = F.isnotnull("is_batch")
        layers = {
            "batch_events": F.when(is_batch, count),
            "speed_events": F.when(~is_batch, count),
        }
        totals = sum_columns(*layers, *STEP_COLUMNS, "revenue")
        return rows.withColumns(layers).groupBy(_GROUP_KEYS).agg(*totals)

    def _store(self, events: DataFrame, batch_name: str) -> None:
        """Write events sorted by day, then count them and any an interrupted run left uncounted."""
        # Rebalance so each task sorts a bounded partition, not a whole decompressed input split.
        by_day = events.select(_DEDUP_KEYS).hint("rebalance", "event_date")
        self._events.write(by_day.sortWithinPartitions("event_date"), batch_name)
        counted_batches = set(self._batch.deliveries())
        for name in (
            name for name in self._events.deliveries() if name not in counted_batches
        ):
            cutoff = None if name == _HISTORY else int(name.removeprefix(_TAKEOVER))
            marker = constant_frame(
                self._spark, [{"taken_until": F.lit(cutoff).cast("bigint")}]
            )
            counts = (
                self._events.delivered(name)
                .groupBy(_GROUP_KEYS)
                .agg(*funnel_measures())
            )
            self._batch.write(
                counts.unionByName(marker.dropna(), allowMissingColumns=True), name
            )
