"""Detect two fraud patterns in the event stream and emit one alert per episode.

* 'blind_buying': several purchases in a short window, of products the user had not browsed.
* 'scraping': a high number of views in a short window.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.measures import is_event_type
from tillstream.functions.time import HOUR, MINUTE
from tillstream.models.recommendations import filter_interactions
from tillstream.schema import PURCHASE, VIEW
from tillstream.sources.messages import decode_events
from tillstream.sources.serving import UpsertTable
from tillstream.sources.topics import Topic
from tillstream.streaming.revising import revising_sink
from tillstream.streaming.runner import run_streams

_EVENT_COLUMNS = ["user_id", "product_id", "event_type", "second"]
_EPISODE_COLUMNS = ["pattern", "first", "last", "matches"]
_EPISODES_SCHEMA = (
    "episodes array<struct<pattern string, first bigint, last bigint, matches bigint>>"
)


@dataclass(frozen=True)
class FraudRules:
    """Event count thresholds for each pattern over a trailing window of `span_seconds`.

    A purchase is blind if the user did not view or cart the product in the preceding
    `browsing_seconds`. Consecutive matches at most `span_seconds` apart form one episode.
    """

    blind_purchases: int = 4
    views: int = 20
    span_seconds: int = MINUTE
    browsing_seconds: int = 30 * MINUTE

    def __post_init__(self) -> None:
        if self.span_seconds + self.browsing_seconds > HOUR:
            raise ValueError("A pattern may look back one hour at most")


def alert_fraud(
    spark: SparkSession,
    topic: Topic,
    output: str,
    every: str | None = None,
    rules: FraudRules = FraudRules(),
) -> DataFrame:
    """Upsert each user's alerts into `<output>/fraud/alerts` and return one row per alert.

    Ongoing episodes are included. Late events may extend, merge or retract alerts, and duplicate
    events are counted once.
    """
    fraud_dir = f"{output}/fraud"
    hourly_table = UpsertTable(spark, f"{fraud_dir}/hours", ["user_id", "target"])
    hourly_table.schema = StructType.fromDDL(
        f"user_id string, target bigint, {_EPISODES_SCHEMA}"
    )
    alerts_table = UpsertTable(spark, f"{fraud_dir}/alerts", ["user_id"])
    alerts_table.schema = StructType.fromDDL(f"user_id string, {_EPISODES_SCHEMA}")

    def update_alerts(
        affected_hours: DataFrame, interactions: DataFrame, delivery_id: str
    ) -> None:
        keys = list(hourly_table.key)
        new_episodes = _merge_episodes(
            _find_rule_matches(interactions, rules), keys, rules
        )
        # Upsert previously stored hours even if they now have no episodes, to retract the old ones.
        stale_keys = hourly_table.read().select(keys).join(affected_hours, keys, "semi")
        hourly_table.write(new_episodes.join(stale_keys, keys, "full"), delivery_id)
        users = hourly_table.delivered(delivery_id).select("user_id").distinct()
        partial_episodes = (
            hourly_table.read()
            .join(users, "user_id")
            .select("user_id", F.inline("episodes"))
        )
        alerts_table.write(
            users.join(
                _merge_episodes(partial_episodes, ["user_id"], rules), "user_id", "left"
            ),
            delivery_id,
        )
        hourly_table.release()
        alerts_table.release()

    interactions = filter_interactions(decode_events(topic.read_stream(spark))).select(
        _EVENT_COLUMNS
    )
    run_streams(
        spark,
        revising_sink(interactions, "user_id", fraud_dir, update_alerts),
        every=every,
    )
    return (
        alerts_table.read()
        .select("user_id", F.inline("episodes"))
        .withColumns({bound: F.timestamp_seconds(bound) for bound in ("first", "last")})
        .withColumnsRenamed({"first": "first_match_at", "last": "last_match_at"})
    )


def _find_rule_matches(interactions: DataFrame, rules: FraudRules) -> DataFrame:
    """Return the rule matches in each user's `target` hour as single-match episodes.

    Events are first deduplicated and aggregated per second, which bounds the size of both windows.
    """
    second = F.col("second")
    product_window = Window.partitionBy("user_id", "target", "product_id").orderBy(
        second
    )
    last_browsed_at = F.max(F.when(~is_event_type(PURCHASE), second)).over(
        product_window
    )
    is_blind = F.coalesce(
        second - last_browsed_at > rules.browsing_seconds, F.lit(True)
    )
    pattern = F.when(is_event_type(VIEW), "scraping").when(is_blind, "blind_buying")

    partition_keys = ["user_id", "target", "pattern"]
    trailing_window = (
        Window.partitionBy(partition_keys)
        .orderBy(second)
        .rangeBetween(1 - rules.span_seconds, 0)
    )
    threshold = F.when(F.col("pattern") == "scraping", rules.views).otherwise(
        rules.blind_purchases
    )
    return (
        interactions.select(*_EVENT_COLUMNS, "target", "age")
        .repartition("user_id", "target", "product_id")
        .distinct()
        .withColumn("pattern", pattern)
        .dropna(subset="pattern")
        .groupBy(*partition_keys, second, "age")
        .count()
        .withColumn("in_span", F.sum("count").over(trailing_window))
        .filter((F.col("age") == 0) & (F.col("in_span") >= threshold))
        .withColumns({"first": second, "last": second, "matches": F.lit(1)})
    )


def _merge_episodes(
    partial_episodes: DataFrame, keys: list[str], rules: FraudRules
) -> DataFrame:
    """Merge same-pattern episodes at most `span_seconds` apart into an `episodes` array per key."""
    episode_window = Window.partitionBy(*keys, "pattern").orderBy("first")
    gap_seconds = F.col("first") - F.lag("last").over(episode_window)
    return (
        partial_episodes.withColumn(
            "episode", F.count_if(gap_seconds > rules.span_seconds).over(episode_window)
        )
        .groupBy(*keys, "pattern", "episode")
        .agg(
            *map(F.expr, ("min(first) first", "max(last) last", "sum(matches) matches"))
        )
        .groupBy(keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(*_EPISODE_COLUMNS))).alias("episodes")
        )
    )
