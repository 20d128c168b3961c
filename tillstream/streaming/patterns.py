"""Streaming event patterns: deduplication, sessionization, abandoned carts and view attribution.

All state is bounded by the watermark, and none is keyed by user or product alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import (
    FUNNEL_COLUMNS,
    funnel_measures,
    is_event_type,
    sum_columns,
)
from tillstream.functions.prices import finite_or_null
from tillstream.functions.text import non_empty
from tillstream.functions.time import MINUTE, period_index
from tillstream.operators.events import filter_non_empty
from tillstream.schema import CART, EVENT_COLUMNS, PURCHASE, VIEW
from tillstream.streaming.windows import WATERMARK_DELAY, WindowConfig, with_watermark

HALF_HOUR = 30 * MINUTE
NUM_SHARDS = 4

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def deduplicate_events(
    events: DataFrame, watermark_delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Emit each distinct event once, in the first micro-batch that contains it. Runs in update mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a producer in
    a retry loop cannot overload one task. An event is new if it has appeared in only one batch.
    """
    batch_timestamp = F.current_timestamp()
    return (
        with_watermark(events, watermark_delay)
        .withColumn("delivery", batch_timestamp)
        .groupBy("clock", *EVENT_COLUMNS)
        .agg((F.min("delivery") == F.max("delivery")).alias("is_new"))
        .filter("is_new")
        .select(*EVENT_COLUMNS)
    )


def aggregate_activity_slices(
    events: DataFrame, gap_seconds: int = HALF_HOUR
) -> DataFrame:
    """Aggregate each user's activity per time slice, as input to `visits`. Runs in update mode.

    The slice length equals the session gap, so a slice never spans two sessions. Unlike session
    windows, slices are partially aggregated before the shuffle and expose sessions that are still open.
    """
    time_bounds = [
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
    ]
    user_events = filter_non_empty(events, "user_id")
    return WindowConfig(gap_seconds).aggregate(
        user_events, ["user_id"], [*time_bounds, *funnel_measures()]
    )


def visits(slices: DataFrame, gap_seconds: int = HALF_HOUR) -> DataFrame:
    """Sessionize stored slices into visits, where consecutive events are at most `gap_seconds` apart.

    The number of slices per user is bounded by the time range, regardless of event volume.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_second")
    idle_seconds = F.col("first_second") - F.lag("last_second").over(user_window)
    return (
        slices.withColumn(
            "visit", F.count_if(idle_seconds > gap_seconds).over(user_window)
        )
        .groupBy("user_id", "visit")
        .agg(
            F.timestamp_seconds(F.min("first_second")).alias("visit_start"),
            F.timestamp_seconds(F.max("last_second")).alias("visit_end"),
            *sum_columns(*FUNNEL_COLUMNS),
        )
        .drop("visit")
    )


def detect_abandoned_carts(
    events: DataFrame, timeout_seconds: int = HALF_HOUR
) -> DataFrame:
    """Return cart additions where the user does not buy the product within `timeout_seconds`.

    Runs in append mode: an alert is emitted once the watermark passes its deadline.
    Both sides are pre-aggregated to one row per key and second, which bounds the work per join key.
    """
    group_keys = [*_USER_PRODUCT_KEYS, "clock", "second"]
    carts = (
        _filter_by_event_type(events, CART)
        .groupBy(*group_keys)
        .agg(F.max(finite_or_null()).alias("price"))
    )
    purchases = _filter_by_event_type(events, PURCHASE).groupBy(*group_keys).count()
    return (
        _interval_join(carts, purchases, _USER_PRODUCT_KEYS, timeout_seconds, "left")
        .filter(F.isnull("later.second"))
        .select(
            "earlier.user_id",
            "earlier.product_id",
            F.timestamp_seconds("earlier.second").alias("carted_at"),
            F.timestamp_seconds(F.col("earlier.second") + timeout_seconds).alias(
                "deadline"
            ),
            "price",
        )
    )


def join_purchases_to_views(
    events: DataFrame, lookback_seconds: int = HALF_HOUR, shards: int = NUM_SHARDS
) -> DataFrame:
    """Join each purchase message to the buyer's recent views of the product. Runs in append mode.

    Views are salted into `shards` by offset and the far fewer purchases are replicated to every
    shard, so a bot repeatedly viewing one product does not skew the join.
    """
    columns = [*_USER_PRODUCT_KEYS, "clock", "second", "partition_id", "msg_offset"]
    salt = F.pmod(F.hash("msg_offset"), shards).alias("shard")
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    views = _filter_by_event_type(events, VIEW).select(*columns, salt)
    purchases = _filter_by_event_type(events, PURCHASE).select(*columns, all_salts)
    return _interval_join(
        views, purchases, [*_USER_PRODUCT_KEYS, "shard"], lookback_seconds, "inner"
    ).select(
        F.col("later.partition_id").alias("purchase_partition"),
        F.col("later.msg_offset").alias("purchase_offset"),
        F.col("earlier.partition_id").alias("view_partition"),
        F.col("earlier.msg_offset").alias("view_offset"),
        "later.user_id",
        "later.product_id",
        F.timestamp_seconds("later.second").alias("purchased_at"),
        F.timestamp_seconds("earlier.second").alias("viewed_at"),
        (F.col("later.second") - F.col("earlier.second")).alias("lag_seconds"),
    )


def _filter_by_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Return events of one type that have a user and a product, watermarked on the full stream.

    Catalyst pushes a filter below the watermark unless it references the watermarked column. The
    watermark would then stall, and no alerts be emitted, until the next purchase. Null keys are
    replaced with empty strings, because the join would otherwise infer such a filter for them.
    """
    predicate = is_event_type(event_type) & non_empty(*_USER_PRODUCT_KEYS)
    watermarked = with_watermark(events.fillna("", _USER_PRODUCT_KEYS))
    return watermarked.filter(F.when(predicate, F.col("clock")) == F.col("clock"))


def _interval_join(
    earlier: DataFrame,
    later: DataFrame,
    join_keys: list[str],
    max_lag_seconds: int,
    how: str,
) -> DataFrame:
    """Join on `join_keys` where the later row is 0 to `max_lag_seconds` after the earlier one.

    The join key includes the earlier row's period, which spreads a long backlog for one key across
    partitions. The range condition on `clock` lets Spark evict state that can no longer match.
    """
    period = period_index("second", max_lag_seconds)
    left = earlier.withColumn("period", period).alias("earlier")
    right = later.withColumn("period", F.explode(F.array(period - 1, period))).alias(
        "later"
    )
    conditions = [
        *(f"earlier.{key} = later.{key}" for key in (*join_keys, "period")),
        f"later.second - earlier.second BETWEEN 0 AND {max_lag_seconds}",
        "later.clock >= earlier.clock",
        f"later.clock <= earlier.clock + INTERVAL {max_lag_seconds} SECONDS",
    ]
    return left.join(right, F.expr(" AND ".join(conditions)), how)
