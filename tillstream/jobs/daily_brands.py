"""Incrementally update a daily brand summary from exports, without rereading the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.measures import FUNNEL_COLUMNS, funnel_measures, percentage
from tillstream.operators.events import timestamped_events
from tillstream.sources.csv_export import list_files, read_events_by_file
from tillstream.sources.serving import CounterTable

_HISTORY_MARKER = "(history)"
_FILES_PER_WRITE = 10_000


class DailyBrandSummary:
    """Funnel metrics per UTC date and brand, with a manifest of processed files.

    Both share one table: each row holds either metrics or the ID of an `included` file. They are
    committed atomically, so retrying an interrupted run never double-counts a file.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        keys = ["included", "event_date", "brand"]
        self._table = CounterTable(spark, f"{output}/daily_brands", keys)

    def add_history(self, events: DataFrame) -> None:
        """Load the historical events that predate the exports, unless already loaded."""
        if self._table.exists() and self._included().filter(
            F.col("included") == _HISTORY_MARKER
        ).take(1):
            return
        self._add(events, [_HISTORY_MARKER])

    def add_next_files(self, dataset: str, max_files: int) -> int:
        """Load up to `max_files` unprocessed export files and return the number loaded."""
        files = list_files(self._spark, dataset)
        if self._table.exists():
            is_included = F.col("file_id").cast("string") == F.col("included")
            files = files.join(self._included(), is_included, "anti")
        new_file_ids = [row.file_id for row in files.orderBy("file_id").take(max_files)]
        if new_file_ids:
            events = read_events_by_file(self._spark, dataset).filter(
                F.col("file_id").isin(new_file_ids)
            )
            self._add(events, [str(file_id) for file_id in new_file_ids])
        return len(new_file_ids)

    def add_new_files(self, dataset: str) -> None:
        """Load all unprocessed export files."""
        while self.add_next_files(dataset, _FILES_PER_WRITE) == _FILES_PER_WRITE:
            continue

    def read(self) -> DataFrame:
        """Return the summary, equivalent to a full recomputation over all loaded events."""
        metrics = self._table.read().filter(F.isnull("included"))
        conversion = percentage("purchases", "views").alias("view_to_purchase_rate")
        return metrics.select("event_date", "brand", *FUNNEL_COLUMNS, conversion)

    def _included(self) -> DataFrame:
        return self._table.read().select("included").dropna()

    def _add(self, events: DataFrame, sources: list[str]) -> None:
        metrics = (
            timestamped_events(events)
            .groupBy("event_date", "brand")
            .agg(*funnel_measures())
        )
        manifest = self._spark.range(1, numPartitions=1).select(
            F.explode(F.lit(sources)).alias("included")
        )
        self._table.write(metrics.unionByName(manifest, allowMissingColumns=True))
