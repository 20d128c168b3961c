"""Streaming sinks. Each sink function returns a `StreamOutput` for `runner.run_streams` to start."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstream.plans.parallel import map_in_parallel
from tillstream.plans.scratch import cached
from tillstream.sources.console import print_rows, save_rows_as_text
from tillstream.sources.serving import AppendTable

Transform = Callable[[DataFrame], DataFrame]

_BATCH_PREFIX = "batch-"


class StreamOutput(NamedTuple):
    """A streaming query ready to start. `waits_for_time` means it emits as the watermark advances."""

    writer: DataStreamWriter
    waits_for_time: bool = False


def callback_sink(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> StreamOutput:
    """Call `process_batch` with each micro-batch's new and updated rows and its batch ID.

    After a restart, the last batch may be processed again.
    """
    writer = rows.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return StreamOutput(writer.foreachBatch(process_batch))


def batch_sink(
    rows: DataFrame, table: AppendTable, transform: Transform | None = None
) -> StreamOutput:
    """Write each micro-batch to a table exactly once, applying `transform` first if given."""
    return split_sink(
        rows, {table: transform or (lambda batch_df: batch_df)}, table.path
    )


def split_sink(
    rows: DataFrame,
    routes: Mapping[AppendTable, Transform],
    output_dir: str,
    echo: bool = False,
    limit: int | None = None,
    save_text: bool = False,
) -> StreamOutput:
    """Apply each table's transform to every micro-batch and write the result exactly once.

    `echo` fetches the rows to the driver and prints them, up to `limit` if set. With `save_text`, the
    executors write all rows as text to `<table>_printout/batch-<id>`, which scales to any batch size.

    The checkpoint is stored in `output_dir`, which should also contain the tables: batch IDs are only
    meaningful with that checkpoint, so they must all be kept, moved or deleted together.
    """
    for table, transform in routes.items():
        table.schema = transform(rows).schema

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_table(table: AppendTable) -> None:
            table_df = routes[table](batch_df)
            # Save the text first, since a batch already committed to the table is skipped on retry.
            if save_text:
                save_rows_as_text(
                    table_df, f"{table.path}_printout", format_batch_name(batch_id)
                )
            table.write(table_df, format_batch_name(batch_id))
            table.release()
            if echo:
                _print_changes(table_df, table.path.rpartition("/")[2], batch_id, limit)

        # Evaluating a micro-batch updates the query's state, so it must be evaluated exactly once.
        pending_tables = [
            table for table in routes if should_write_batch(table, batch_id)
        ]
        if len(pending_tables) == 1 and not (echo or save_text):
            write_table(pending_tables[0])
            return
        with cached(batch_df):
            batch_df.write.format("noop").mode("append").save()
            map_in_parallel(batch_df.sparkSession, write_table, pending_tables)

    return callback_sink(rows, process_batch, f"{output_dir}/_progress")


def console_sink(rows: DataFrame, name: str, checkpoint_dir: str) -> StreamOutput:
    """Print each micro-batch's changed rows, untruncated, without storing them."""
    return callback_sink(
        rows,
        lambda batch_df, batch_id: _print_changes(batch_df, name, batch_id),
        checkpoint_dir,
    )


def parquet_sink(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    waits_for_time: bool = False,
) -> StreamOutput:
    """Append finalized rows to a Parquet directory exactly once, using Spark's built-in file sink."""
    writer = rows.writeStream.format("parquet").partitionBy(*partition_by)
    return StreamOutput(
        writer.options(path=path, checkpointLocation=f"{path}/_progress"),
        waits_for_time,
    )


def format_batch_name(batch_id: int) -> str:
    """Return the name under which a table records a micro-batch."""
    return f"{_BATCH_PREFIX}{batch_id}"


def should_write_batch(table: AppendTable, batch_id: int) -> bool:
    """Return whether this batch has yet to be written to the table.

    Raises `RuntimeError` if the table and stream are out of sync, which would lose or duplicate rows.
    """
    batch_names = (
        name for name in reversed(table.deliveries()) if name.startswith(_BATCH_PREFIX)
    )
    latest_batch = next(batch_names, format_batch_name(-1))
    if latest_batch not in (
        format_batch_name(batch_id - 1),
        format_batch_name(batch_id),
    ):
        raise RuntimeError(
            f"{table.path} is out of step with its stream, now at delivery {batch_id}"
        )
    return latest_batch != format_batch_name(batch_id)


def _print_changes(
    rows: DataFrame, name: str, batch_id: int, limit: int | None = None
) -> None:
    """Print rows labeled with the output name and batch ID, since outputs may print concurrently."""
    labels = (F.lit(name).alias("output"), F.lit(batch_id).alias("delivery"))
    # Rebalancing computes all partitions at once and coalesces small ones before they are fetched.
    print_rows(rows.hint("rebalance").select(*labels, "*"), limit)
