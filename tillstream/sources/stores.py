"""File-based tables with crash-safe overwrites.

Plain files cannot be replaced atomically, so new rows are first staged in a journal next to the
table, followed by a manifest of the partitions they replace. Once the manifest exists, any run can
complete the overwrite. Both are then truncated so that no extra copy of the data is retained.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.files import exists, save_table, table_path, write_partitioned
from tillstream.sources.formats import (
    read_format,
    detect_text_compression,
    write_export,
)


@dataclass(frozen=True)
class Store:
    """The table at `<root>/<name>`: an export if `file_format` is set, otherwise a Parquet table.

    A Parquet table may be partitioned by the column `partition`, of type `partition_type`.
    """

    name: str
    file_format: str | None = None
    partition: str | None = None
    partition_type: str = "date"

    def has_files(self, spark: SparkSession, root: str) -> bool:
        """Return whether the table has any data files."""
        path = table_path(root, self.name)
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        return exists(spark, path) and not reader.load(path).select("path").isEmpty()

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the full table."""
        if self.file_format:
            return read_format(spark, root, self.file_format)
        path = table_path(root, self.name)
        rows = spark.read.parquet(path)
        if not self.partition:
            return rows
        data_ddl = rows.drop(self.partition).schema.toDDL()
        return spark.read.schema(
            f"{data_ddl}, {self.partition} {self.partition_type}"
        ).parquet(path)

    def replace(self, root: str, rows: DataFrame, partitions: DataFrame) -> None:
        """Overwrite `partitions` (as strings) with `rows`, or the whole table if unpartitioned."""
        save_table(rows, root, self._journal, compression="zstd")
        codec = detect_text_compression(rows.sparkSession, root, self.file_format)
        manifest = partitions.toDF("part").withColumn(
            "codec", F.lit(codec).cast("string")
        )
        # Write the manifest as a single file so that it appears atomically.
        save_table(manifest.repartition(1), root, self._note)
        self.finish_replacing(rows.sparkSession, root)

    def finish_replacing(self, spark: SparkSession, root: str) -> None:
        """Complete the pending overwrite recorded in the manifest, if any."""
        if not exists(spark, table_path(root, self._journal)):
            return
        paths = [path for path in [table_path(root, self._note)] if exists(spark, path)]
        if (
            manifest := spark.read.schema("part string, codec string")
            .parquet(*paths)
            .collect()
        ):
            rows = spark.read.parquet(table_path(root, self._journal))
            self._overwrite(
                root, rows, [row.part for row in manifest], manifest[0].codec
            )
        for name in (self._note, self._journal):
            save_table(spark.sql("SELECT '' AS part WHERE false"), root, name)

    @property
    def _journal(self) -> str:
        return f"{self.name}_replacement"

    @property
    def _note(self) -> str:
        return f"{self.name}_replacing"

    def _overwrite(
        self,
        root: str,
        rows: DataFrame,
        partitions: Sequence[str | None],
        codec: str | None,
    ) -> None:
        if self.file_format:
            write_export(rows, root, self.file_format, codec)
        elif not self.partition:
            save_table(rows, root, self.name)
        else:
            write_partitioned(rows, root, self.name, self.partition, replace="same")
            written_partitions = (
                rows.select(F.col(self.partition).cast("string")).distinct().collect()
            )
            # Dynamic overwrite skips partitions with no new rows, so truncate those individually.
            for part in set(partitions) - {part for (part,) in written_partitions}:
                self._empty_partition(root, rows, part)

    def _empty_partition(self, root: str, rows: DataFrame, part: str | None) -> None:
        spark, view = rows.sparkSession, self._note
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {view} ({rows.schema.toDDL()}) "
            "USING parquet OPTIONS (path :path, partitionOverwriteMode 'static')",
            {"path": table_path(root, self.name)},
        )
        partition_literal = "NULL" if part is None else f"'{part}'"
        spark.sql(
            f"INSERT OVERWRITE {view} PARTITION ({self.partition} = {partition_literal}) "
            f"SELECT {', '.join(['NULL'] * (len(rows.columns) - 1))} WHERE false"
        )
        spark.catalog.dropTempView(view)
