"""Directory and table I/O helpers for any file system that Spark is configured to use."""

import re
from collections.abc import Callable
from typing import Literal

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER_CONF_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` via the JVM, as PySpark has no API for this."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory so that all its files become visible at `target` at once."""
    file_system, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller wrote during this run."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def table_path(root: str, name: str) -> str:
    """Return a table's path. Tables get overwritten, so `name` is checked for path traversal."""
    if not root or not re.fullmatch(r"[\w-]+", name):
        raise ValueError(
            f"Expected a folder and a plain table name, got {root!r} and {name!r}"
        )
    return f"{root}/{name}"


def save_table(
    rows: DataFrame, root: str, name: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table `<root>/<name>` with `rows` and read it back."""
    path = table_path(root, name)
    rows.write.mode("overwrite").parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_or_create_table(
    spark: SparkSession, compute: Callable[[], DataFrame], root: str, name: str
) -> DataFrame:
    """Read `<root>/<name>`, computing and saving it first if it has no `_SUCCESS` marker."""
    path = table_path(root, name)
    if not exists(spark, f"{path}/_SUCCESS"):
        compute().write.mode("overwrite").option(
            SUCCESS_MARKER_CONF_KEY, "true"
        ).parquet(path)
    return spark.read.parquet(path)


def write_partitioned(
    rows: DataFrame,
    root: str,
    name: str,
    partition_col: str,
    replace: Literal["all", "same", "nothing"],
) -> None:
    """Write the Parquet table `<root>/<name>`, partitioned by `partition_col`.

    `replace` selects static overwrite ("all"), dynamic partition overwrite ("same") or append
    ("nothing"). Rebalancing first avoids small files while spreading large partitions across tasks.
    """
    writer = rows.hint("rebalance", partition_col).write.partitionBy(partition_col)
    writer = writer.option(
        "partitionOverwriteMode", "dynamic" if replace == "same" else "static"
    )
    writer.mode("append" if replace == "nothing" else "overwrite").parquet(
        table_path(root, name)
    )
