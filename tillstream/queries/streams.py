"""Streaming jobs that run until all messages in the recorded event topic are consumed."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs import monitors, publishing, stream_events
from tillstream.jobs.fraud_alerts import alert_fraud
from tillstream.jobs.health_alerts import HealthAlerts
from tillstream.jobs.layered_funnel import LayeredFunnel
from tillstream.jobs.serving import upsert_event_counts
from tillstream.jobs.stream_metrics import build_metrics_stream, run_metrics
from tillstream.plans.scratch import scratch_folder
from tillstream.sources.messages import decode_events
from tillstream.sources.tables import event_topic, shop_events, stored_event_counts
from tillstream.sources.topics import FolderTopic
from tillstream.streaming import live, patterns
from tillstream.streaming.runner import replay, replay_by_period
from tillstream.streaming.windows import WindowConfig

# Falls in the middle of a window, during the midnight traffic spike.
RESTART_AT = datetime(2024, 4, 2, 0, 0, 1, tzinfo=UTC)
BATCH_CUTOFF = datetime(2024, 4, 2, tzinfo=UTC)


def stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three windowed aggregations concurrently and union them into a common schema."""
    output_dir = scratch_folder(spark, "metrics")
    tables = run_metrics(spark, event_topic(data_dir), output_dir, printout=True)
    column_mapping = {
        "brand": "label",
        "top_category": "label",
        "revenue": "total_value",
        "view_count": "event_count",
    }
    metric_dfs = (
        table.read()
        .withColumnsRenamed(column_mapping)
        .withColumn("output_name", F.lit(name))
        for name, table in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    ).select(
        "output_name",
        "window_start",
        "window_end",
        "label",
        "event_type",
        "event_count",
        "total_value",
        "avg_price",
        "purchase_count",
    )


def stream_send_time_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window category metrics by producer time so replayed old events are not treated as late."""
    output_dir = scratch_folder(spark, "send-time")
    table_name = "category_metrics"
    window_config = WindowConfig(time_column="produced_at")
    tables = run_metrics(
        spark,
        event_topic(data_dir),
        output_dir,
        [table_name],
        window_config,
        echo=False,
    )
    return tables[table_name].read()


def stream_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events replayed in 30-minute batches, dropping late data for closed windows."""
    recorded_messages = event_topic(data_dir).read(spark)
    output_dir = scratch_folder(spark, "late")
    topic = FolderTopic(f"{output_dir}/topic")
    events = decode_events(topic.read_stream(spark))
    tables, stream = build_metrics_stream(events, output_dir, ["event_counts"])
    replay_by_period(recorded_messages, patterns.HALF_HOUR, topic, stream)
    return tables["event_counts"].read()


def stream_restart_job(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Compute brand metrics by arrival time, stopping and resuming the stream at `restart_at`."""
    recorded_messages = event_topic(data_dir).read(spark)
    output_dir = scratch_folder(spark, "restart")
    topic = FolderTopic(f"{output_dir}/topic")
    table = monitors.AUDIENCE.table(spark, output_dir)
    replay(
        recorded_messages,
        [int(restart_at.timestamp())],
        topic,
        monitors.AUDIENCE.stream(topic, table),
    )
    return monitors.AUDIENCE.read(table)


def event_counts_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed event counts into the per-window serving table and return the table."""
    output_dir = scratch_folder(spark, "serving")
    existing_df = stored_event_counts(spark, data_dir)
    return upsert_event_counts(
        spark, event_topic(data_dir), output_dir, existing_df
    ).read()


def publish_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish windowed counts to a metrics topic and read back the latest values."""
    output_dir = scratch_folder(spark, "publish-metrics")
    metrics_topic = FolderTopic(f"{output_dir}/topic")
    publishing.publish_metrics(spark, event_topic(data_dir), metrics_topic, output_dir)
    return publishing.get_latest_metrics(metrics_topic.read(spark))


def live_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard feed: the latest 100 non-empty 1-second buckets and their totals."""
    return _run_monitor(monitors.DASHBOARD, spark, data_dir)


def live_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's rolling totals at each non-empty 1-second bucket."""
    return _run_monitor(
        replace(monitors.DASHBOARD, view=live.rolling_totals), spark, data_dir
    )


def stream_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each minute's traffic with the preceding ten minutes."""
    return _run_monitor(monitors.SPIKES, spark, data_dir)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by demand over a 10-minute window sliding every 5 minutes."""
    return _run_monitor(monitors.TRENDS, spark, data_dir)


def stream_latency_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and producer-to-broker latency percentiles per minute."""
    return _run_monitor(monitors.LATENCY, spark, data_dir)


def stream_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive or quarantine each message and return it with its status."""
    output_dir = scratch_folder(spark, "messages")
    stored_messages = stream_events.archive_messages(
        spark, event_topic(data_dir), output_dir
    )
    return stored_messages.drop("msg_key", "msg_value")


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's events across producer retries and replays."""
    return _run_monitor(monitors.DISTINCT_EVENTS, spark, data_dir)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap."""
    return _run_monitor(monitors.VISITS, spark, data_dir)


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart additions not followed by a purchase within 30 minutes."""
    output_dir = scratch_folder(spark, "carts")
    return stream_events.alert_abandoned_carts(spark, event_topic(data_dir), output_dir)


def stream_view_purchase_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the buyer's views of the product in the preceding 30 minutes."""
    output_dir = scratch_folder(spark, "viewed-purchases")
    return stream_events.link_purchases(spark, event_topic(data_dir), output_dir)


def stream_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic in 30-minute batches and return the state of each health alert rule."""
    recorded_messages = event_topic(data_dir).read(spark)
    output_dir = scratch_folder(spark, "health")
    topic = FolderTopic(f"{output_dir}/topic")
    alerts = HealthAlerts(spark, output_dir)
    replay_by_period(recorded_messages, patterns.HALF_HOUR, topic, alerts.stream(topic))
    return alerts.read()


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incident of purchasing without browsing or of high-rate scraping."""
    return alert_fraud(spark, event_topic(data_dir), scratch_folder(spark, "fraud"))


def batch_speed_serving_job(
    spark: SparkSession, data_dir: str, until: datetime = BATCH_CUTOFF
) -> DataFrame:
    """Serve the daily brand funnel from batch and speed layers after a batch run up to `until`."""
    funnel = LayeredFunnel(spark, scratch_folder(spark, "layers"))
    topic = event_topic(data_dir)
    funnel.load_history(shop_events(spark, data_dir))
    funnel.stream(topic)
    funnel.take_over(topic, until)
    return funnel.view()


def _run_monitor(
    monitor: monitors.Monitor, spark: SparkSession, data_dir: str
) -> DataFrame:
    return monitor.run(
        spark, event_topic(data_dir), scratch_folder(spark, monitor.name)
    )
