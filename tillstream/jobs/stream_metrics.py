"""Compute windowed metrics by event type, brand and category in a single streaming job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.messages import decode_events
from tillstream.sources.serving import UpsertTable
from tillstream.sources.topics import Topic
from tillstream.streaming.runner import run_streams
from tillstream.streaming.sinks import StreamOutput, split_sink
from tillstream.streaming.windows import METRICS, WindowConfig, windowed_metrics


def run_metrics(
    spark: SparkSession,
    topic: Topic,
    output: str,
    names: Sequence[str] = tuple(METRICS),
    window_config: WindowConfig = WindowConfig(),
    every: str | None = None,
    echo: bool | None = None,
    limit: int | None = None,
    printout: bool = False,
) -> dict[str, UpsertTable]:
    """Maintain a table for each of the named `METRICS`, printing changed rows if `echo` is set.

    The topic is read and decoded once for all metrics, and undecodable messages are skipped. A
    later run resumes from the checkpoint, including open windows. Any failed write fails the job.
    `limit` caps the console rows per table and micro-batch, and does not affect stored rows. With
    `printout`, the executors write all changed rows to text files next to each table. `echo`
    defaults to off with `printout`, and to on without it.
    """
    echo = not printout if echo is None else echo
    events = decode_events(topic.read_stream(spark))
    tables, stream = build_metrics_stream(
        events, output, names, window_config, echo, limit, printout
    )
    run_streams(spark, stream, every=every)
    return tables


def build_metrics_stream(
    events: DataFrame,
    output: str,
    names: Sequence[str] = tuple(METRICS),
    window_config: WindowConfig = WindowConfig(),
    echo: bool = False,
    limit: int | None = None,
    printout: bool = False,
) -> tuple[dict[str, UpsertTable], StreamOutput]:
    """Return the tables under `<output>/metrics` and the unstarted stream that writes to them."""
    folder = f"{output}/metrics"
    tables = {
        name: UpsertTable(
            events.sparkSession, f"{folder}/{name}", METRICS[name].row_key
        )
        for name in names
    }
    routes = {tables[name]: METRICS[name].rows for name in names}
    metrics = windowed_metrics(events, names, window_config)
    return tables, split_sink(metrics, routes, folder, echo, limit, printout)
