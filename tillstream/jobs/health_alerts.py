"""Alert rules for event stream health, evaluated per micro-batch.

Five rules count the messages that fail them:

* 'undecodable', and 'untimed' for an event without a parseable timestamp;
* 'dropped': the event's window had closed, so the windowed metrics exclude it;
* 'future': the event time is ahead of the arrival time by more than the watermark delay;
* 'slow': the producer-to-broker latency exceeded two seconds.

'idle' counts the minutes without any message, in the half hours that the micro-batch spans. The job
is meant to run once per half hour.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.measures import sum_columns
from tillstream.functions.time import MINUTE, parse_send_time, period_index
from tillstream.operators.events import with_timestamp
from tillstream.plans.reshape import explode_records
from tillstream.sources.messages import decode_messages
from tillstream.sources.serving import AppendTable
from tillstream.sources.topics import Topic
from tillstream.streaming.live import LATENCY_THRESHOLD_MICROSECONDS
from tillstream.streaming.patterns import HALF_HOUR
from tillstream.streaming.runner import run_streams
from tillstream.streaming.sinks import StreamOutput, callback_sink, format_batch_name
from tillstream.streaming.windows import WATERMARK_DELAY_SECONDS, WINDOW_SECONDS

_ALERT_SCHEMA = (
    "delivery_start timestamp, rule string, checked bigint, failed bigint, state string, "
    "latest_event bigint"
)


class HealthAlerts:
    """Maintains `<output>/health_alerts`, with one row per non-empty micro-batch and rule.

    A rule is breached if at least `breach_percent` of the messages fail it, or by any idle minute.
    Its state is 'raised', then 'firing' while the breach lasts, then 'cleared' once, and otherwise
    'ok'. Each micro-batch depends only on the previous one's rows, so a restart loses no state.
    """

    def __init__(self, spark: SparkSession, output: str, breach_percent: float = 5):
        self._table = AppendTable(spark, f"{output}/health_alerts")
        self._table.schema = StructType.fromDDL(_ALERT_SCHEMA)
        self._breach_percent = breach_percent

    def stream(self, topic: Topic) -> StreamOutput:
        """Build the stream that writes to the table, without starting it."""
        messages = topic.read_stream(self._table.spark)
        decoded = with_timestamp(
            decode_messages(messages, ["event_time", "produced_at"])
        )
        return callback_sink(decoded, self._deliver, f"{self._table.path}/_progress")

    def read(self) -> DataFrame:
        """Return all rule results written so far."""
        return self._table.read().drop("latest_event")

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        previous_rows = []
        if batch_names := self._table.deliveries():
            previous_rows = (
                self._table.delivered(batch_names[-1]).drop("delivery_start").collect()
            )
        active_rules = [
            row.rule for row in previous_rows if row.state in ("raised", "firing")
        ]
        latest_event = F.lit(
            previous_rows[0].latest_event if previous_rows else None
        ).cast("bigint")

        failed = F.col("failed")
        was_breached = F.col("rule").isin(active_rules)
        is_breached = F.when(F.col("rule") == "idle", failed > 0).otherwise(
            failed * 100 >= F.col("checked") * self._breach_percent
        )
        state = F.when(
            is_breached, F.when(was_breached, "firing").otherwise("raised")
        ).otherwise(F.when(was_breached, "cleared").otherwise("ok"))
        results = _count_rule_failures(batch_df, latest_event).withColumn(
            "state", state
        )
        self._table.write(
            results.select(self._table.schema.names), format_batch_name(batch_id)
        )
        self._table.release()


def watch_health(
    spark: SparkSession, topic: Topic, output: str, every: str | None = None
) -> DataFrame:
    """Run `HealthAlerts` from the last checkpoint and return all rule results."""
    alerts = HealthAlerts(spark, output)
    run_streams(spark, alerts.stream(topic), every=every)
    return alerts.read()


def _count_rule_failures(messages: DataFrame, latest_event: Column) -> DataFrame:
    """Return `checked` and `failed` counts per rule, given the latest event time seen before."""
    event_seconds = F.unix_seconds("event_timestamp")
    arrival_micros = F.unix_micros("appended_at")
    window_end = (period_index(event_seconds, WINDOW_SECONDS) + 1) * WINDOW_SECONDS
    rules = {
        "undecodable": ~F.col("decodable"),
        "untimed": F.col("decodable") & event_seconds.isNull(),
        "dropped": window_end <= latest_event - WATERMARK_DELAY_SECONDS,
        "future": (event_seconds - WATERMARK_DELAY_SECONDS) * 1_000_000
        > arrival_micros,
        "slow": arrival_micros - F.unix_micros(parse_send_time())
        > LATENCY_THRESHOLD_MICROSECONDS,
    }
    half_hour = period_index(F.col("minute") * MINUTE, HALF_HOUR)
    minutes = (F.max(half_hour) - F.min(half_hour) + 1) * (HALF_HOUR // MINUTE)
    totals = (
        messages.groupBy(
            period_index(F.unix_seconds("appended_at"), MINUTE).alias("minute")
        )
        .agg(
            F.count("*").alias("messages"),
            F.max(event_seconds).alias("latest_event"),
            *(F.count_if(is_failure).alias(rule) for rule, is_failure in rules.items()),
        )
        .agg(
            F.timestamp_seconds(F.min(half_hour) * HALF_HOUR).alias("delivery_start"),
            F.greatest(F.max("latest_event"), latest_event).alias("latest_event"),
            minutes.alias("minutes"),
            (minutes - F.count("*")).alias("idle"),
            *sum_columns("messages", *rules),
        )
    )
    checked_columns = {**dict.fromkeys(rules, "messages"), "idle": "minutes"}
    rows = (
        {"rule": r, "checked": F.col(c), "failed": F.col(r)}
        for r, c in checked_columns.items()
    )
    return totals.select("delivery_start", "latest_event", explode_records(rows))
