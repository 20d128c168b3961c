"""Run streaming queries concurrently and replay a recorded topic in batches."""

import logging
import threading
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.time import period_index
from tillstream.plans.parallel import shuffle_partition_count
from tillstream.plans.scratch import scratch_folder
from tillstream.session import changed_settings
from tillstream.sources.files import (
    escape_glob,
    glob_paths,
    move_folder,
    write_partitioned,
)
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.sinks import StreamOutput

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_PROVIDER = f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
_FS_CHECKPOINT_FILE_MANAGER = (
    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
)
_POLL_SECONDS = 1

_start_lock = threading.Lock()
_log = logging.getLogger(__name__)


def run_streams(
    spark: SparkSession,
    *outputs: StreamOutput,
    every: str | None = None,
    width: int | None = None,
) -> None:
    """Run streaming queries concurrently. If one fails, stop them all and raise its error.

    Without `every`, the queries process the data available since their last run and terminate. With
    a trigger interval such as '2 seconds', they run until interrupted. Late rows dropped by a
    watermark are reported in a warning. `width` is the number of state partitions for a new query,
    and defaults to `shuffle_partition_count`.
    """
    queries: list[StreamingQuery] = []
    try:
        for output in outputs:
            queries.append(start_stream(spark, output, every, width))
        active_queries, last_reported_ids = queries, [-1] * len(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            last_reported_ids = list(map(_report_late_rows, queries, last_reported_ids))
    finally:
        for query in queries:
            query.stop()


def _report_late_rows(query: StreamingQuery, last_reported_id: int) -> int:
    """Warn about late rows dropped after batch `last_reported_id`, and return the last ID reported."""
    for progress in query.recentProgress:
        num_dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if num_dropped and progress.batchId > last_reported_id:
            last_reported_id = progress.batchId
            _log.warning(
                "Delivery %d dropped %d late rows or groups of rows",
                last_reported_id,
                num_dropped,
            )
    return last_reported_id


def start_stream(
    spark: SparkSession,
    output: StreamOutput,
    every: str | None = None,
    width: int | None = None,
) -> StreamingQuery:
    """Start a streaming query without waiting for it to terminate."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    overrides = {"spark.sql.shuffle.partitions": str(width)} if width else {}
    with _start_lock, changed_settings(
        spark, _build_stream_conf(spark, output) | overrides
    ):
        return output.writer.trigger(**trigger).start()


def _build_stream_conf(spark: SparkSession, output: StreamOutput) -> dict[str, str]:
    # Keep state off-heap in RocksDB, unless the session configures another provider.
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        # On a local file system, the default checkpoint manager spawns a process for every rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
            _FS_CHECKPOINT_FILE_MANAGER
        )
    conf = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partition_count(spark))

    # Queries that emit on the watermark may chain stateful operators and need no-data batches to emit.
    # Others have at most one stateful operator, which can drop late events using the current watermark
    # instead of the previous batch's, so a window closes as soon as its watermark delay has passed.
    waits_for_time = str(output.waits_for_time).lower()
    conf["spark.sql.streaming.statefulOperator.allowMultiple"] = waits_for_time
    conf["spark.sql.streaming.noDataMicroBatches.enabled"] = waits_for_time
    return conf


def replay(
    messages: DataFrame,
    cutoffs: Iterable[int],
    topic: FolderTopic,
    *outputs: StreamOutput,
) -> None:
    """Replay recorded messages, unchanged and in batches, to the queries that read `topic`.

    `cutoffs` are arrival times in epoch seconds. At each cutoff the queries process the available
    data, stop, and are then resumed. This simulates restarts while consuming a topic.
    """
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        batch_df = messages
        if start is not None:
            batch_df = batch_df.filter(
                F.col("appended_at") >= F.timestamp_seconds(F.lit(start))
            )
        if end is not None:
            batch_df = batch_df.filter(
                F.col("appended_at") < F.timestamp_seconds(F.lit(end))
            )
        topic.append(batch_df)
        run_streams(messages.sparkSession, *outputs)


def replay_by_period(
    messages: DataFrame, period_seconds: int, topic: FolderTopic, output: StreamOutput
) -> None:
    """Replay recorded messages, unchanged, to one running query, with one batch per arrival period.

    The messages are read once and staged in one directory per period. Each directory is then moved
    as a whole into `topic`, which must be on the same file system as the shared storage.
    """
    spark = messages.sparkSession
    staging_dir = scratch_folder(messages.sparkSession, "periods")
    with_period = messages.withColumn(
        "period", period_index(F.unix_seconds("appended_at"), period_seconds)
    )
    write_partitioned(with_period, staging_dir, "messages", "period", replace="all")
    partition_dirs = glob_paths(spark, f"{escape_glob(staging_dir)}/messages/period=*")
    query = start_stream(spark, output, every="0 seconds")
    last_reported_id = -1
    try:
        for period, partition_dir in sorted(
            (int(path.rpartition("=")[2]), path) for path in partition_dirs
        ):
            move_folder(spark, partition_dir, f"{topic.path}/period-{period}")
            # Wait twice: the first call may return on a source poll that began before the move.
            query.processAllAvailable()
            query.processAllAvailable()
            last_reported_id = _report_late_rows(query, last_reported_id)
    finally:
        query.stop()
