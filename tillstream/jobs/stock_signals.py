"""Join live purchases with stock and promotion feeds to detect stockouts in real time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.time import HOUR, MINUTE
from tillstream.operators.events import (
    filter_non_empty,
    filter_by_type,
    timestamped_events,
)
from tillstream.schema import PURCHASE
from tillstream.sources.serving import UpsertTable
from tillstream.streaming.revising import revising_sink
from tillstream.streaming.runner import run_streams

STOCK_FEED_SCHEMA = "product_id string, counted_at timestamp, level bigint"
PROMOTION_FEED_SCHEMA = "product_id string, starts_at timestamp"

_MESSAGE_ID_COLUMNS = ["partition_id", "msg_offset"]
_SIGNAL_SCHEMA = (
    "partition_id bigint, msg_offset bigint, product_id string, purchased_at timestamp, "
    "stock_left bigint, signal string, promotion_start timestamp"
)


def run_stock_signals(
    events: DataFrame,
    stock: DataFrame,
    promotions: DataFrame,
    output: str,
    every: str | None = None,
    promotion_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Combine three streams and upsert one row per purchase message into `<output>/stock/signals`.

    `stock` follows `STOCK_FEED_SCHEMA` and gives a product's stock level for the UTC hour of the
    count; the latest count in an hour is used. Each purchase deducts one unit, ordered by time and
    offset. Its `signal` is 'sold_out' for the last unit, 'oversold' after that, otherwise 'ok', and
    null while the level is unknown. `promotions` follows `PROMOTION_FEED_SCHEMA`, and each one
    lasts `promotion_seconds`. Rows are updated when late-arriving data affects them.
    """
    if promotion_seconds > HOUR:
        raise ValueError("A promotion may last one hour at most")
    spark = events.sparkSession
    folder = f"{output}/stock"
    signals = UpsertTable(spark, f"{folder}/signals", _MESSAGE_ID_COLUMNS)
    signals.schema = StructType.fromDDL(_SIGNAL_SCHEMA)

    def upsert_signals(reopened: DataFrame, rows: DataFrame, batch_name: str) -> None:
        signals.write(_compute_signals(rows, promotion_seconds), batch_name)
        signals.release()

    purchases = timestamped_events(
        filter_by_type(filter_non_empty(events, "product_id"), PURCHASE)
    )
    rows = purchases.select("product_id", "second", *_MESSAGE_ID_COLUMNS)
    for feed in (
        stock.selectExpr("product_id", "unix_seconds(counted_at) AS second", "level"),
        promotions.selectExpr(
            "product_id", "unix_seconds(starts_at) AS second", "true AS promo"
        ),
    ):
        rows = rows.unionByName(feed.dropna(), allowMissingColumns=True)
    run_streams(
        spark, revising_sink(rows, "product_id", folder, upsert_signals), every=every
    )
    return signals.read()


def _compute_signals(rows: DataFrame, promotion_seconds: int) -> DataFrame:
    """Compute the remaining stock, signal and active promotion for each purchase.

    To limit skew from best sellers, each product-hour is pre-aggregated to one row per second, and
    individual sales are sorted only within a second.
    """
    second = F.col("second")
    in_hour = F.col("age") == 0
    is_sale = in_hour & F.isnotnull("msg_offset")
    group_keys = ["product_id", "target", "second"]
    hour_window = Window.partitionBy("product_id", "target")
    running_window = hour_window.orderBy(second)
    stock_level = F.max_by("level", F.when(F.isnotnull("level"), second)).over(
        hour_window
    )
    stock_by_second = (
        rows.hint("rebalance")
        .groupBy(group_keys)
        .agg(
            F.count_if(is_sale).alias("units"),
            F.max(F.when(in_hour, F.col("level"))).alias("level"),
            F.max(F.when(F.col("promo"), second)).alias("promoted_at"),
        )
        .select(
            *group_keys,
            (stock_level - F.sum("units").over(running_window) + F.col("units")).alias(
                "in_stock"
            ),
            F.max("promoted_at").over(running_window).alias("promoted_at"),
        )
    )
    sale_rank = F.row_number().over(
        Window.partitionBy(group_keys).orderBy(_MESSAGE_ID_COLUMNS)
    )
    stock_left = F.col("stock_left")
    promoted_at = F.col("promoted_at")
    signal = (
        F.when(stock_left > 0, "ok")
        .when(stock_left == 0, "sold_out")
        .when(stock_left < 0, "oversold")
    )
    promotion_start = F.when(second < promoted_at + promotion_seconds, promoted_at)
    return (
        rows.filter(is_sale)
        .repartition(*group_keys)
        .join(stock_by_second, group_keys)
        .withColumn("stock_left", F.col("in_stock") - sale_rank)
        .select(
            *_MESSAGE_ID_COLUMNS,
            "product_id",
            F.timestamp_seconds(second).alias("purchased_at"),
            stock_left,
            signal.alias("signal"),
            F.timestamp_seconds(promotion_start).alias("promotion_start"),
        )
    )
