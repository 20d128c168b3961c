"""Metrics for the live dashboard and topic monitoring.

Each metric has two stages. The first aggregates events into small time buckets, which a job stores.
The second queries the stored buckets in batch, since a stream cannot sort or compare across rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import (
    STEP_COLUMNS,
    event_count,
    coalesce_zero,
    step_counts,
    total,
    sum_columns,
)
from tillstream.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    parse_send_time,
    period_index,
    time_label,
)
from tillstream.operators.events import filter_non_empty, filter_by_type
from tillstream.plans.ordered import explode_to_later_periods, with_running
from tillstream.plans.ranking import top_k_per_group
from tillstream.plans.reshape import scalar_aggregate
from tillstream.schema import CART, PURCHASE
from tillstream.streaming.windows import WindowConfig

# Number of non-empty one-second buckets that the dashboard displays and totals.
RECENT_BUCKETS = 100
TREND_STEP_SECONDS = 5 * MINUTE
LATENCY_THRESHOLD_MICROSECONDS = 2_000_000

_SKETCH_SIZE = 1600
_LATENCY_COUNT_COLUMNS = ("messages", "measured", "over_two_seconds")
_LATENCY_PERCENTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def live_counts(events: DataFrame) -> DataFrame:
    """Count views, carts and purchases per second of arrival time. Empty buckets are omitted."""
    return events.groupBy(floor_time("appended_at", 1).alias("bucket")).agg(
        *step_counts()
    )


def recent_buckets(counts: DataFrame, n: int = RECENT_BUCKETS) -> DataFrame:
    """Return the latest `n` buckets in chronological order."""
    return counts.orderBy(F.desc("bucket")).limit(n).orderBy("bucket")


def live_totals(counts: DataFrame, n: int | None = RECENT_BUCKETS) -> DataFrame:
    """Return one row of totals over the latest `n` buckets, or all buckets if `n` is None."""
    buckets = counts if n is None else recent_buckets(counts, n)
    return buckets.agg(*(total(name).alias(f"total_{name}") for name in STEP_COLUMNS))


def dashboard_feed(counts: DataFrame, n: int = RECENT_BUCKETS) -> DataFrame:
    """Return the latest `n` buckets with time labels and totals for the dashboard."""
    global_window = Window.partitionBy()
    return recent_buckets(counts, n).select(
        "bucket",
        time_label("bucket").alias("time_label"),
        *STEP_COLUMNS,
        *(
            F.sum(name).over(global_window).alias(f"total_{name}")
            for name in STEP_COLUMNS
        ),
    )


def rolling_totals(counts: DataFrame, n: int = RECENT_BUCKETS) -> DataFrame:
    """Compute cumulative totals, and rolling totals over each bucket and the `n - 1` preceding it.

    A rolling total is the difference between two cumulative totals `n` buckets apart.
    """
    cumulative_aggs = {f"cumulative_{name}": (F.sum, name) for name in STEP_COLUMNS}
    running_totals = with_running(
        counts.withColumn("second", F.unix_seconds("bucket")),
        [],
        "second",
        period_index("second", HOUR),
        {"number": (F.sum, F.lit(1)), **cumulative_aggs},
    )
    lagged_totals = running_totals.select(
        (F.col("number") + n).alias("number"),
        *(
            F.col(f"cumulative_{name}").alias(f"expired_{name}")
            for name in STEP_COLUMNS
        ),
    )
    rolling_cols = (
        (F.col(f"cumulative_{name}") - coalesce_zero(f"expired_{name}")).alias(
            f"total_{name}"
        )
        for name in STEP_COLUMNS
    )
    return running_totals.join(lagged_totals, "number", "left").select(
        "bucket", *STEP_COLUMNS, *rolling_cols, *cumulative_aggs
    )


def minute_counts(events: DataFrame) -> DataFrame:
    """Count events per minute of arrival time."""
    minute = floor_time("appended_at", MINUTE).alias("minute_start")
    return events.groupBy(minute).agg(event_count())


def traffic_spikes(
    counts: DataFrame, baseline_minutes: int = 10, factor: int = 3, min_events: int = 10
) -> DataFrame:
    """Flag spikes against the mean of the preceding minutes, counting empty minutes as 0."""
    minute = period_index(F.unix_seconds("minute_start"), MINUTE)
    age = F.col("age")
    minute_stats = (
        explode_to_later_periods(counts, minute, baseline_minutes)
        .groupBy("target")
        .agg(
            F.sum(F.when(age == 0, F.col("event_count"))).alias("event_count"),
            total(F.when(age > 0, F.col("event_count"))).alias("earlier"),
        )
        .filter(F.isnotnull("event_count"))
        .withColumn(
            "settled",
            F.col("target")
            >= scalar_aggregate(counts, F.min(minute)) + baseline_minutes,
        )
    )
    count = F.col("event_count")
    baseline_sum = F.col("earlier")
    has_baseline = F.col("settled")
    is_spike = (
        has_baseline
        & (count >= min_events)
        & (count * baseline_minutes >= baseline_sum * factor)
    )
    return minute_stats.select(
        F.timestamp_seconds(F.col("target") * MINUTE).alias("minute_start"),
        count,
        F.when(has_baseline, baseline_sum / baseline_minutes).alias("baseline"),
        is_spike.alias("is_spike"),
    )


def product_demand(
    events: DataFrame, step_seconds: int = TREND_STEP_SECONDS
) -> DataFrame:
    """Count carts and purchases per product in tumbling windows of `step_seconds`.

    Each event falls in one tumbling window but, by default, in two sliding trend windows.
    """
    demand_events = filter_by_type(
        filter_non_empty(events, "product_id"), CART, PURCHASE
    )
    return WindowConfig(step_seconds).aggregate(
        demand_events, ["product_id"], step_counts()[1:]
    )


def trending_products(
    demand: DataFrame,
    k: int = 10,
    step_seconds: int = TREND_STEP_SECONDS,
    steps: int = 2,
) -> DataFrame:
    """Return the top `k` products by carts plus purchases per sliding window of `steps` steps."""
    step_index = period_index(F.unix_seconds("window_end"), step_seconds)
    window_totals = (
        explode_to_later_periods(demand, step_index, steps - 1)
        .groupBy("target", "product_id")
        .agg(F.sum("carts").alias("carts"), F.sum("purchases").alias("purchases"))
    )
    order_by = [(F.col("carts") + F.col("purchases")).desc(), "product_id"]
    return top_k_per_group(window_totals, ["target"], order_by, k).select(
        F.timestamp_seconds((F.col("target") - steps) * step_seconds).alias(
            "window_start"
        ),
        F.timestamp_seconds(F.col("target") * step_seconds).alias("window_end"),
        "place",
        "product_id",
        "carts",
        "purchases",
    )


def latency_summaries(decoded_messages: DataFrame) -> DataFrame:
    """Aggregate message counts and send-to-arrival latency (microseconds) per minute of arrival.

    `sketch` is a bounded-size KLL sketch of the minute's latencies with about 0.2% rank error.
    """
    latency = F.unix_micros("appended_at") - F.unix_micros(parse_send_time())
    return (
        decoded_messages.withColumn("latency", latency)
        .groupBy(floor_time("appended_at", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count("latency").alias("measured"),
            F.count_if(F.col("latency") > LATENCY_THRESHOLD_MICROSECONDS).alias(
                "over_two_seconds"
            ),
            F.kll_sketch_agg_bigint("latency", _SKETCH_SIZE).alias("sketch"),
            F.max("latency").alias("max_latency_us"),
        )
    )


def merge_latencies(summaries: DataFrame) -> DataFrame:
    """Merge partial latency summaries into one row per minute."""
    return summaries.groupBy("minute_start").agg(
        *sum_columns(*_LATENCY_COUNT_COLUMNS),
        F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"),
        F.max("max_latency_us").alias("max_latency_us"),
    )


def latency_by_minute(summaries: DataFrame) -> DataFrame:
    """Return each minute's latency summary with its sketch replaced by approximate percentiles."""
    percentiles = (
        F.when(
            F.col("measured") > 0,
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)),
        )
        for rank in _LATENCY_PERCENTILES.values()
    )
    columns = (
        value.alias(name) for name, value in zip(_LATENCY_PERCENTILES, percentiles)
    )
    return summaries.select(
        "minute_start", *_LATENCY_COUNT_COLUMNS, *columns, "max_latency_us"
    )
