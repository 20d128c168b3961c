"""Command-line interface with one subcommand per job. A failed job exits with a non-zero status."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs import (
    archive,
    monitors,
    publishing,
    serving,
    stream_events,
    summaries,
)
from tillstream.jobs.batch_reports import run_reports
from tillstream.jobs.csv_load import validate_and_load
from tillstream.jobs.daily_brands import DailyBrandSummary
from tillstream.jobs.erasure import erase_from_stores, erase_users
from tillstream.jobs.experiments import run_experiments
from tillstream.jobs.export import export_events
from tillstream.jobs.fraud_alerts import alert_fraud
from tillstream.jobs.health_alerts import watch_health
from tillstream.jobs.layered_funnel import LayeredFunnel
from tillstream.jobs.live_recommendations import refresh_recommendations
from tillstream.jobs.profile import describe_tables, run_inferred_profile, run_profile
from tillstream.jobs.reconcile import reconcile_paths
from tillstream.jobs.startup import run_startup
from tillstream.jobs.stock_signals import (
    PROMOTION_FEED_SCHEMA,
    STOCK_FEED_SCHEMA,
    run_stock_signals,
)
from tillstream.jobs.stream_metrics import run_metrics
from tillstream.models import customers
from tillstream.models.anomalies import score_sessions
from tillstream.models.cart_conversion import predict_cart_conversion
from tillstream.models.categories import assign_categories
from tillstream.models.clusters import cluster_users
from tillstream.models.recommendations import recommend_as_of
from tillstream.operators.events import events_sql
from tillstream.queries.catalog import get_query_registry
from tillstream.schema import EVENT_SCHEMA
from tillstream.session import build_session
from tillstream.sources.console import print_rows
from tillstream.sources.csv_export import (
    LINE_KEY,
    read_events_csv,
    read_numbered_events,
)
from tillstream.sources.files import save_table
from tillstream.sources.formats import FILE_FORMATS
from tillstream.sources.messages import decode_events
from tillstream.sources.topics import open_topic
from tillstream.streaming.windows import TIME_COLUMN_PARSERS, METRICS, WindowConfig

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MONITORS = {
    "dashboard": monitors.DASHBOARD,
    "spikes": monitors.SPIKES,
    "trends": monitors.TRENDS,
    "latency": monitors.LATENCY,
    "audience": monitors.AUDIENCE,
    "visits": monitors.VISITS,
    "distinct-events": monitors.DISTINCT_EVENTS,
}
_WATCH_JOBS = {
    **{name: monitor.run for name, monitor in _MONITORS.items()},
    "archive": stream_events.archive_messages,
    "abandoned-carts": stream_events.alert_abandoned_carts,
    "viewed-purchases": stream_events.link_purchases,
    "fraud": alert_fraud,
    "health": watch_health,
}

_PREDICTORS = {
    "churn": customers.predict_churn,
    "spend": customers.predict_spend,
    "cart-conversion": predict_cart_conversion,
    "products": recommend_as_of,
}
_ANALYSES = {
    "clusters": cluster_users,
    "categories": assign_categories,
    "anomalies": score_sessions,
    "active-users": summaries.report_active_users,
    "sampled-brands": summaries.report_from_sample,
}

_TOPIC_ARGUMENT = {
    "type": open_topic,
    "help": "kafka://host:port/name, or a message folder",
}
_ARGUMENTS = {
    "dataset": {"help": "CSV files with a header, or a .parquet table of their lines"},
    "events": {"help": "a Parquet table of events"},
    "requests": {"help": "a Parquet table with request_id and user_id"},
    "topic": _TOPIC_ARGUMENT,
    "metrics_topic": _TOPIC_ARGUMENT,
    "statement": {"help": "SQL over the view ecommerce_events"},
    "monitor": {"choices": _MONITORS},
    "what": {"choices": _WATCH_JOBS},
    "outcome": {"choices": _PREDICTORS},
    "study": {"choices": _ANALYSES},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day to predict, as yyyy-mm-dd",
    },
    "name": {
        "choices": get_query_registry(),
        "metavar": "name",
        "help": "a query listed below",
    },
    "data_dir": {"help": "the folder of the shop's Parquet tables"},
    "tables": {"nargs": "+", "help": "Parquet tables of any schema"},
    "stock": {
        "help": "a folder of Parquet files with product_id, counted_at and level"
    },
    "promotions": {"help": "a folder of Parquet files with product_id and starts_at"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "an instant, such as 2024-04-02T00:00Z",
    },
    "first_day": {
        "type": date.fromisoformat,
        "help": "the experiments' first day, as yyyy-mm-dd",
    },
    "experiments": {"nargs": "+", "help": "the names of the experiments"},
    "--rows": {
        "type": int,
        "help": "print at most this many rows per table (default: all)",
    },
    "--shards": {
        "type": int,
        "help": "for viewed-purchases: tasks per user and product",
    },
    "--max-lead-seconds": {
        "type": int,
        "help": "ignore events dated this far after arrival",
    },
    "--csv": {"action": "store_true", "help": "the events are a CSV export"},
    "--output": {
        "default": "results",
        "help": "folder for results (default: %(default)s)",
    },
    "--every": {
        "help": "keep running at this interval, such as '2 seconds'; else drain and end"
    },
    "--delivery": {
        "default": "backfill",
        "help": "the name of this delivery's quarantine",
    },
    "--key": {
        "default": "event_type",
        "help": "the message key (default: %(default)s)",
    },
    "--metrics": {"nargs": "+", "choices": METRICS, "default": tuple(METRICS)},
    "--window-seconds": {"type": int, "default": WindowConfig.seconds},
    "--lateness": {"default": WindowConfig.lateness},
    "--time-column": {
        "choices": TIME_COLUMN_PARSERS,
        "default": WindowConfig.time_column,
    },
    "--formats": {"nargs": "+", "choices": FILE_FORMATS, "default": FILE_FORMATS},
}
_WINDOW_OPTIONS = (
    "--window-seconds",
    "--lateness",
    "--time-column",
    "--max-lead-seconds",
    "--every",
)

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand. Any DataFrame it returns is printed."""

    def register(handler: Command) -> Command:
        _commands[name] = (handler, (*arguments, "--output", "--rows"))
        return handler

    return register


def _events(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.csv:
        return read_events_csv(spark, args.events)
    return spark.read.parquet(args.events).to(EVENT_SCHEMA)


def _parse_window_options(args: Namespace) -> WindowConfig:
    return WindowConfig(
        args.window_seconds, args.lateness, args.time_column, args.max_lead_seconds
    )


@_register_command("startup", "dataset")
def _run_startup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile a CSV export, then run the reports on it."""
    return run_startup(spark, args.dataset, args.output)


@_register_command("profile", "dataset")
def _run_profile(spark: SparkSession, args: Namespace) -> None:
    """Save and print the data profile of a CSV export."""
    run_profile(spark, args.dataset, args.output, args.rows)


@_register_command("infer", "dataset")
def _run_inferred_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the schema of each CSV file and profile it."""
    return run_inferred_profile(spark, args.dataset, args.output).orderBy(
        "file_id", "column_no"
    )


@_register_command("describe", "tables")
def _describe_tables(spark: SparkSession, args: Namespace) -> None:
    """Save and print counts, ranges and exact statistics for every column of the given tables."""
    tables = {path: spark.read.parquet(path) for path in args.tables}
    describe_tables(tables, args.output, args.rows)


@_register_command("reports", "dataset")
def _run_reports(spark: SparkSession, args: Namespace) -> None:
    """Save and print the five standard reports for a CSV export."""
    run_reports(spark, args.dataset, args.output, args.rows)


@_register_command("load", "dataset")
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load valid rows from a CSV export and quarantine invalid ones."""
    return validate_and_load(spark, args.dataset, args.output).orderBy(
        "file_id", "verdict"
    )


@_register_command("publish", "dataset", "topic", "--key")
def _publish_export(spark: SparkSession, args: Namespace) -> None:
    """Publish a CSV export to a topic as JSON messages."""
    publishing.publish_export(spark, args.dataset, args.topic, args.output, args.key)


@_register_command("reconcile", "dataset")
def _reconcile_paths(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check that the streaming pipeline accounts for every event in a CSV export."""
    return reconcile_paths(spark, args.dataset, args.output)


@_register_command("stream", "topic", "--metrics", *_WINDOW_OPTIONS)
def _stream_metrics(spark: SparkSession, args: Namespace) -> None:
    """Stream windowed metrics by event type, brand and category."""
    window_config = _parse_window_options(args)
    console_options = {"echo": True, "limit": args.rows}
    run_metrics(
        spark,
        args.topic,
        args.output,
        args.metrics,
        window_config,
        args.every,
        **console_options,
    )


@_register_command("serve-counts", "topic", *_WINDOW_OPTIONS)
def _serve_counts(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic into the per-window serving table."""
    serving.upsert_event_counts(
        spark, args.topic, args.output, None, _parse_window_options(args), args.every
    )


@_register_command("serve-brands", "events", "--csv")
def _serve_brands(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the brand funnel into the per-brand serving table."""
    return serving.upsert_brand_analytics(_events(spark, args), args.output)


@_register_command("publish-metrics", "topic", "metrics_topic", *_WINDOW_OPTIONS)
def _publish_metrics(spark: SparkSession, args: Namespace) -> None:
    """Publish windowed event counts to a metrics topic."""
    publishing.publish_metrics(
        spark,
        args.topic,
        args.metrics_topic,
        args.output,
        _parse_window_options(args),
        args.every,
    )


@_register_command("watch", "what", "topic", "--every", "--shards")
def _run_watch_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job for monitoring or pattern detection."""
    options = (
        {"shards": args.shards}
        if args.shards and args.what == "viewed-purchases"
        else {}
    )
    return _WATCH_JOBS[args.what](spark, args.topic, args.output, args.every, **options)


@_register_command("stock", "topic", "stock", "promotions", "--every")
def _run_stock_signals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Join streaming purchases with stock and promotion feeds, and flag stockouts."""
    events = decode_events(args.topic.read_stream(spark))
    stock = spark.readStream.schema(STOCK_FEED_SCHEMA).parquet(args.stock)
    promotions = spark.readStream.schema(PROMOTION_FEED_SCHEMA).parquet(args.promotions)
    return run_stock_signals(events, stock, promotions, args.output, args.every).filter(
        "signal != 'ok'"
    )


@_register_command("serve-funnel", "events", "topic", "--csv", "--every")
def _serve_funnel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a daily brand funnel that combines historical and streaming events."""
    funnel = LayeredFunnel(spark, args.output)
    funnel.load_history(_events(spark, args))
    funnel.stream(args.topic, args.every)
    return funnel.view()


@_register_command("take-over", "topic", "until")
def _finalize_funnel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace provisional `serve-funnel` counts with corrected ones, up to an arrival time."""
    funnel = LayeredFunnel(spark, args.output)
    funnel.take_over(args.topic, args.until)
    return funnel.view()


@_register_command("show", "monitor")
def _show_monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print a monitor's latest rows while `watch` keeps it up to date."""
    monitor = _MONITORS[args.monitor]
    df = monitor.read(monitor.table(spark, args.output))
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.orderBy(*map(F.desc, timestamp_cols), *df.columns)


@_register_command("recommend", "events", "topic", "--csv", "--every")
def _refresh_recommendations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh active users' recommendations using a model trained on historical events."""
    return refresh_recommendations(
        _events(spark, args), args.topic, args.output, every=args.every
    )


@_register_command("clean", "events", "--csv")
def _build_clean_archive(spark: SparkSession, args: Namespace) -> None:
    """Build the cleaned archive."""
    archive.build_clean_archive(_events(spark, args), args.output)


@_register_command("store", "events", "--csv")
def _store(spark: SparkSession, args: Namespace) -> None:
    """Write events to the history table that `backfill` and `erase` maintain."""
    archive.write_history(_events(spark, args), args.output)


@_register_command("backfill", "events", "--csv", "--delivery")
def _merge_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge late-arriving events into the history table."""
    daily_stats = archive.merge_backfill(
        _events(spark, args), args.output, args.delivery
    )
    return daily_stats.filter("offered > 0")


@_register_command("erase", "requests")
def _erase_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete the requesting users' events from the history table."""
    return erase_users(spark.read.parquet(args.requests), args.output).filter(
        "erased > 0"
    )


@_register_command("erase-derived", "requests")
def _erase_derived(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete the requesting users' rows from archives, exports, the sample and recommendations."""
    return erase_from_stores(spark.read.parquet(args.requests), args.output)


@_register_command("export", "events", "--csv", "--formats")
def _export_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export events in several file formats and verify the output."""
    return export_events(_events(spark, args), args.output, args.formats)


@_register_command("refresh", "events", "dataset", "--csv")
def _refresh_daily_brands(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add new export files to the daily brand summary, initialized from historical events."""
    summary = DailyBrandSummary(spark, args.output)
    summary.add_history(_events(spark, args))
    summary.add_new_files(args.dataset)
    return summary.read().orderBy(["event_date", "revenue"], ascending=False)


@_register_command("predict", "outcome", "events", "cutoff", "--csv")
def _run_prediction(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on events before the cutoff date, and save the model and its predictions."""
    predictions = _PREDICTORS[args.outcome](
        _events(spark, args), args.cutoff, args.output
    )
    return save_table(predictions, args.output, args.outcome)


@_register_command("study", "study", "events", "--csv")
def _run_analysis(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a model or summary from all events and save it with its results."""
    if args.csv and args.study == "sampled-brands":
        numbered_events = read_numbered_events(spark, args.events)
        results = summaries.report_from_sample(
            numbered_events, args.output, identity=LINE_KEY
        )
    else:
        results = _ANALYSES[args.study](_events(spark, args), args.output)
    return save_table(results, args.output, args.study)


@_register_command("experiment", "events", "first_day", "experiments", "--csv")
def _run_experiments(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign users to variants, and compare each variant with the control over four weeks."""
    report = run_experiments(
        _events(spark, args), args.experiments, args.first_day, args.output
    )
    return save_table(report, args.output, "experiments").orderBy(
        "experiment", "variant"
    )


@_register_command("sql", "events", "statement", "--csv")
def _run_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement over events and save its result."""
    return save_table(
        events_sql(_events(spark, args), args.statement), args.output, "statement"
    )


@_register_command("query", "name", "data_dir")
def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a registered query and save its result."""
    return save_table(
        get_query_registry()[args.name](spark, args.data_dir), args.output, args.name
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "tillstream", description="Spark analytics for shop events."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:30}{query.__doc__}" for name, query in get_query_registry().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Invalid arguments print a usage message before Spark starts."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"tillstream {args.command}")
    spark.sparkContext.setLogLevel("WARN")
    result = args.run(spark, args)
    if result is not None:
        print_rows(result, args.rows)
