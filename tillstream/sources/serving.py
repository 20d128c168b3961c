"""Merge-on-read Parquet tables that support incremental writes and concurrent reads.

Parquet has no in-place updates, so each batch (delivery) is written to a new directory, called a
*revision*, and readers merge the revisions. A revision is committed once it has a `_SUCCESS`
marker, so a failed write leaves the table unchanged. Only one writer at a time is supported.
"""

import re
import time
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.plans.ranking import top_k_per_group
from tillstream.sources.files import (
    SUCCESS_MARKER_CONF_KEY,
    escape_glob,
    glob_paths,
    remove_folder,
)

# How long compacted revisions are retained for readers that have already listed them.
READER_GRACE_SECONDS = 900


class Revision(NamedTuple):
    """A committed directory. Above level 0, it is a compaction of earlier lower-level revisions."""

    number: int
    level: int
    delivery: str

    @property
    def folder(self) -> str:
        """The directory name, which sorts in commit order."""
        return f"revision={self.number:012d}_{self.level}_{self.delivery}"

    @classmethod
    def of_folder(cls, folder: str) -> "Revision":
        """Parse a revision from its directory name."""
        number, level, batch_id = folder.removeprefix("revision=").split("_", 2)
        return cls(int(number), int(level), batch_id)


class AppendTable:
    """An append-only table with tiered compaction.

    Once a level has `fold_after` revisions, they are compacted into one revision at the next level.
    Readers therefore open few directories, and write amplification is logarithmic.

    Once `schema` is set, explicitly or by a write, reads skip schema inference and a table with no
    committed batches reads as empty.
    """

    def __init__(self, spark: SparkSession, path: str, fold_after: int = 16):
        self.spark = spark
        self.path = path
        self._fold_after = fold_after
        self.schema: StructType | None = None
        self._written: list[Revision] | None = None
        self._own: set[Revision] = set()
        self._absorbed: deque[tuple[float, list[Revision]]] = deque()

    def write(self, df: DataFrame, batch_id: str | None = None) -> str:
        """Write a batch idempotently, skipping an already committed ID, and return the batch ID."""
        batch_id = batch_id or uuid.uuid4().hex[:8]
        if not re.fullmatch(r"[\w-]+", batch_id):
            raise ValueError(f"Expected a plain delivery name, got {batch_id!r}")
        self.schema = df.schema
        if batch_id not in self.deliveries():
            self._commit(df, 0, batch_id)
        while len(to_compact := self._newest_level()) >= self._fold_after:
            self._commit(self._read(to_compact), to_compact[-1].level + 1, "merged")
            self._absorbed.append(
                (time.monotonic(), [r for r in to_compact if r in self._own])
            )
        return batch_id

    def release(self) -> None:
        """Delete revisions this writer wrote and compacted, once the reader grace period expires.

        Streams call this after each batch to prevent unbounded growth of the directory and the
        in-memory history. Deleted batch IDs are no longer tracked; the latest batch is always kept.
        """
        latest_batch = self.deliveries()[-1:]
        while (
            self._absorbed
            and self._absorbed[0][0] + READER_GRACE_SECONDS <= time.monotonic()
        ):
            if any(
                revision.delivery in latest_batch for revision in self._absorbed[0][1]
            ):
                return
            for revision in self._absorbed.popleft()[1]:
                remove_folder(self.spark, f"{self.path}/{revision.folder}")
                self._own.remove(revision)
                self._history().remove(revision)

    def deliveries(self) -> list[str]:
        """Return the committed batch IDs in commit order."""
        return [
            revision.delivery for revision in self._history() if revision.level == 0
        ]

    def delivered(self, batch_id: str) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._read([r for r in self._history() if r.delivery == batch_id])

    def exists(self) -> bool:
        """Return whether the table has any committed revisions."""
        return bool(self._list())

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        if active := _get_active_revisions(self._list()):
            return self._read(active)
        if self.schema:
            return self.spark.read.schema(self.schema).parquet()
        raise FileNotFoundError(f"Nothing has been written to {self.path}")

    def superseded(self) -> list[str]:
        """List directories that new readers no longer need. A retention policy may expire them."""
        revisions = self._list()
        # Retain the latest batch, because a restarted stream may replay it.
        latest_batch = [revision for revision in revisions if revision.level == 0][-1:]
        retained = {*_get_active_revisions(revisions), *latest_batch}
        return [f"{self.path}/{r.folder}" for r in revisions if r not in retained]

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple revisions, identified by the `revision` column."""
        return df

    def _list(self) -> list[Revision]:
        markers = glob_paths(
            self.spark, f"{escape_glob(self.path)}/revision=*/_SUCCESS"
        )
        return [Revision.of_folder(marker.split("/")[-2]) for marker in markers]

    def _history(self) -> list[Revision]:
        if self._written is None:
            self._written = self._list()
        return self._written

    def _newest_level(self) -> list[Revision]:
        active = _get_active_revisions(self._history())
        return [revision for revision in active if revision.level == active[-1].level]

    def _commit(self, df: DataFrame, level: int, batch_id: str) -> None:
        history = self._history()
        revision = Revision(history[-1].number + 1 if history else 0, level, batch_id)
        writer = df.write.option(SUCCESS_MARKER_CONF_KEY, "true")
        writer.mode("overwrite").parquet(f"{self.path}/{revision.folder}")
        history.append(revision)
        self._own.add(revision)

    def _read(self, revisions: Sequence[Revision]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema:
            reader = reader.schema(self.schema)
        df = reader.parquet(
            *(escape_glob(f"{self.path}/{r.folder}") for r in revisions)
        )
        columns = [name for name in df.columns if name != "revision"]
        return (self._merge(df) if len(revisions) > 1 else df).select(*columns)


def _get_active_revisions(revisions: Sequence[Revision]) -> list[Revision]:
    """Return the revisions that have not been superseded by a later compaction."""
    active: list[Revision] = []
    for revision in revisions:
        while active and active[-1].level < revision.level:
            active.pop()
        active.append(revision)
    return active


class _KeyedTable(AppendTable):
    """A table with one row per key. Keys must be unique within a batch; null is a valid key."""

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], fold_after: int = 16
    ):
        super().__init__(spark, path, fold_after)
        self.key = tuple(key)


class UpsertTable(_KeyedTable):
    """A table where an incoming row fully replaces the existing row with the same key."""

    def _merge(self, df: DataFrame) -> DataFrame:
        return top_k_per_group(df, self.key, [F.desc("revision")], 1, name="_age")


class CounterTable(_KeyedTable):
    """A table where incoming metrics are added to the existing totals for the same key."""

    def _merge(self, df: DataFrame) -> DataFrame:
        metric_cols = [
            name for name in df.columns if name not in (*self.key, "revision")
        ]
        return df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )


class SummaryTable(AppendTable):
    """A table that combines incoming and existing summaries with a custom `merge` function."""

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self._combine = merge

    def _merge(self, df: DataFrame) -> DataFrame:
        return self._combine(df)
