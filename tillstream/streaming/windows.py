"""Windowed metrics over decoded events, for both streaming and batch DataFrames.

Windows are tumbling, aligned to the Unix epoch, start-inclusive and end-exclusive. Streaming
queries run in update mode: a window's rows are updated until the watermark delay has passed, and
its state is then evicted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName
from tillstream.functions.measures import (
    STEP_COLUMNS,
    event_count,
    is_event_type,
    step_counts,
    total,
)
from tillstream.functions.prices import finite_or_null
from tillstream.functions.text import top_category
from tillstream.functions.time import (
    floor_time,
    parse_event_time,
    parse_send_time,
    window_key,
)
from tillstream.operators.events import timestamped_events
from tillstream.plans.reshape import to_struct_array
from tillstream.schema import PURCHASE, VIEW

# The default window duration, and how far an event may lag the latest one and still be counted.
WINDOW_SECONDS = 2
WATERMARK_DELAY_SECONDS = 10
WATERMARK_DELAY = f"{WATERMARK_DELAY_SECONDS} seconds"

# Supported event-time columns and their parsers.
TIME_COLUMN_PARSERS = {
    "event_time": parse_event_time,
    "produced_at": parse_send_time,
    "appended_at": F.col,
}

_USER_SHARDS = 64


def with_watermark(
    events: DataFrame,
    watermark_delay: str = WATERMARK_DELAY,
    time_column: str = "event_time",
    max_lead_seconds: int | None = None,
) -> DataFrame:
    """Return the events with a parseable timestamp, watermarked on a new `clock` column.

    The watermark starts at the Unix epoch and would drop an event from an unset device clock even in
    the first batch. `clock` is therefore `event_timestamp` clamped to at least epoch + 1 second.

    The watermark tracks the maximum event time, so one event dated years ahead would close all earlier
    windows. If `max_lead_seconds` is set, events dated more than that after their arrival are dropped.
    """
    clamped_time = F.greatest("event_timestamp", F.timestamp_seconds(F.lit(1)))
    valid_events = timestamped_events(
        events, TIME_COLUMN_PARSERS[time_column](time_column)
    )
    if max_lead_seconds is not None:
        lead_seconds = F.col("second") - F.unix_seconds("appended_at")
        valid_events = valid_events.filter(lead_seconds <= max_lead_seconds)
    return valid_events.withColumn("clock", clamped_time).withWatermark(
        "clock", watermark_delay
    )


def flatten_window_bounds(windowed_df: DataFrame) -> DataFrame:
    """Replace the `window` struct with leading `window_start` and `window_end` columns."""
    return windowed_df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *windowed_df.drop("window").columns,
    )


@dataclass(frozen=True)
class WindowConfig:
    """The tumbling window duration and the settings passed to `with_watermark`."""

    seconds: int = WINDOW_SECONDS
    lateness: str = WATERMARK_DELAY
    time_column: str = "event_time"
    max_lead_seconds: int | None = None

    def watermarked(self, events: DataFrame) -> DataFrame:
        """Apply `with_watermark` to the events using this configuration."""
        return with_watermark(
            events, self.lateness, self.time_column, self.max_lead_seconds
        )

    def aggregate(
        self,
        events: DataFrame,
        keys: Sequence[ColumnOrName],
        measures: Sequence[Column],
    ) -> DataFrame:
        """Apply the watermark and aggregate `measures` by window and `keys`."""
        return self.group(self.watermarked(events), keys, measures)

    def group(
        self, rows: DataFrame, keys: Sequence[ColumnOrName], measures: Sequence[Column]
    ) -> DataFrame:
        """Aggregate `measures` by window and `keys` for rows that are already watermarked."""
        start = floor_time("event_timestamp", self.seconds)
        end = start + F.expr(f"INTERVAL {self.seconds} SECONDS")
        window = F.struct(start.alias("start"), end.alias("end")).alias("window")
        # State eviction uses the window on `clock`, which differs only for pre-epoch timestamps.
        expiry_window = F.window("clock", f"{self.seconds} seconds").alias("expiry")
        return flatten_window_bounds(
            rows.groupBy(expiry_window, window, *keys).agg(*measures).drop("expiry")
        )


class MetricsSpec(NamedTuple):
    """A metrics table definition: its grouping keys per window and its column-to-measure mapping."""

    name: str
    keys: tuple[str, ...]
    columns: Mapping[str, str]

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that identify a row."""
        return ("window_start", *self.keys)

    def rows(self, metrics: DataFrame) -> DataFrame:
        """Select this table's rows and columns from the output of `windowed_metrics`."""
        columns = (F.col(measure).alias(name) for name, measure in self.columns.items())
        table_df = metrics.filter(F.col("table") == self.name)
        return table_df.select("window_start", "window_end", *self.keys, *columns)


# Consumers rely on three misleading names: `revenue` sums prices regardless of event type, and
# `unique_interactions` and `view_count` count all events. Use `brand_audience` for distinct users.
EVENT_COUNTS = MetricsSpec(
    "event_counts",
    ("event_type",),
    {"event_count": "count", "total_value": "sum", "avg_price": "mean"},
)
BRAND_METRICS = MetricsSpec(
    "brand_metrics",
    ("brand", "event_type"),
    {
        "event_count": "count",
        "revenue": "sum",
        "avg_price": "mean",
        "unique_interactions": "count",
    },
)
CATEGORY_METRICS = MetricsSpec(
    "category_metrics",
    ("top_category",),
    {"view_count": "count", "views": "views", "purchase_count": "purchases"},
)
METRICS = {spec.name: spec for spec in (EVENT_COUNTS, BRAND_METRICS, CATEGORY_METRICS)}


def windowed_metrics(
    events: DataFrame, table_names: Sequence[str], config: WindowConfig
) -> DataFrame:
    """Compute several `METRICS` tables in one aggregation, identified by the `table` column.

    Events without a category are excluded from the category metrics.
    """
    keys = ("event_type", "brand", "top_category")
    null_key = F.lit(None).cast("string")
    grouping_sets = (
        {
            "table": name,
            **{k: F.col(k) if k in METRICS[name].keys else null_key for k in keys},
        }
        for name in table_names
    )
    exploded_df = (
        config.watermarked(events)
        .withColumn("top_category", top_category())
        .withColumn("group", F.explode(to_struct_array(grouping_sets)))
        .filter(
            (F.col("group.table") != CATEGORY_METRICS.name)
            | F.isnotnull("top_category")
        )
    )
    measures = [
        F.count("*").alias("count"),
        F.sum(finite_or_null()).alias("sum"),
        F.avg(finite_or_null()).alias("mean"),
        F.count_if(is_event_type(VIEW)).alias("views"),
        F.count_if(is_event_type(PURCHASE)).alias("purchases"),
    ]
    return config.group(
        exploded_df, [f"group.{key}" for key in ("table", *keys)], measures
    )


def windowed_event_counts(
    events: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compute the event count, total price and average price per window and event type."""
    return EVENT_COUNTS.rows(windowed_metrics(events, [EVENT_COUNTS.name], config))


def windowed_brand_metrics(
    events: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compute the event count, total price and average price per window, brand and event type."""
    return BRAND_METRICS.rows(windowed_metrics(events, [BRAND_METRICS.name], config))


def windowed_category_metrics(
    events: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Count all events, views and purchases per window and top-level category."""
    return CATEGORY_METRICS.rows(
        windowed_metrics(events, [CATEGORY_METRICS.name], config)
    )


def event_counts_table(
    events: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Build the per-window serving table, with `row_key` derived from the window start."""
    counts = config.aggregate(
        events, [], [*step_counts(), total(finite_or_null()).alias("total_value")]
    )
    return counts.select(
        window_key("window_start").alias("row_key"), *STEP_COLUMNS, "total_value"
    )


def brand_audience_shards(
    events: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Compute per-shard brand metrics with exact distinct user counts, for `brand_audience` to sum.

    An exact distinct count keeps each window's user IDs in state. Users are sharded by hash so that
    a hot brand does not concentrate all of its users in one task.
    """
    shard = F.pmod(F.xxhash64("user_id"), _USER_SHARDS).alias("shard")
    measures = [
        event_count(),
        F.sum(finite_or_null()).alias("revenue"),
        F.count(finite_or_null()).alias("priced"),
        F.size(F.collect_set("user_id")).alias("users"),
    ]
    return config.aggregate(events, ["brand", "event_type", shard], measures)


def brand_audience(shards: DataFrame) -> DataFrame:
    """Combine the per-shard aggregates into brand metrics with `unique_users`."""
    return shards.groupBy("window_start", "window_end", "brand", "event_type").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("revenue").alias("revenue"),
        F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_price"),
        F.sum("event_count").alias("unique_interactions"),
        F.sum("users").alias("unique_users"),
    )
