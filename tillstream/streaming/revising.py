"""Streams with a one-hour lookback whose results are recomputed when late data arrives.

All rows are appended to a log clustered by time. For only the keys in each micro-batch, the
affected hours are recomputed from the log with ordinary batch operations. There is therefore no
watermark, and the result does not depend on arrival order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.events import hour_block
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.ordered import explode_to_later_periods
from tillstream.plans.scratch import materialize
from tillstream.sources.serving import AppendTable
from tillstream.streaming.sinks import (
    StreamOutput,
    should_write_batch,
    callback_sink,
    format_batch_name,
)

RevisionCallback = Callable[[DataFrame, DataFrame, str], None]


def revising_sink(
    rows: DataFrame, key: str, output_dir: str, on_revision: RevisionCallback
) -> StreamOutput:
    """Log rows with `key` and `second` columns under `output_dir`, and recompute the affected hours.

    `on_revision` receives the affected (`key`, `target` hour) pairs, their input rows, and the batch
    name. A pair's input rows come from its own hour (`age` 0) and the previous hour (`age` 1).
    After a restart, the callback may receive the last batch again.
    """
    log_table = AppendTable(rows.sparkSession, f"{output_dir}/log")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = format_batch_name(batch_id)
        if should_write_batch(log_table, batch_id):
            log_table.write(
                batch_df.withColumn("hour", hour_block()).sortWithinPartitions("hour"),
                batch_name,
            )
        batch_keys = log_table.delivered(batch_name).select(key, "hour")
        affected_keys = materialize(
            explode_to_later_periods(batch_keys, "hour", 1)
            .select(key, "target")
            .distinct()
        )
        target_hours = [
            hour for (hour,) in affected_keys.select("target").distinct().collect()
        ]
        log_df = log_table.read().filter(
            F.col("hour").isin({*target_hours, *(hour - 1 for hour in target_hours)})
        )
        input_df = skew_safe_join(
            explode_to_later_periods(log_df, "hour", 1),
            affected_keys,
            [key, "target"],
            "semi",
        )
        on_revision(affected_keys, input_df, batch_name)
        log_table.release()

    return callback_sink(rows, process_batch, f"{output_dir}/_progress")
