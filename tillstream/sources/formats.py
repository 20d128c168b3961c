"""Lossless event exports in common data lake file formats."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstream.schema import EVENT_SCHEMA
from tillstream.sources.files import table_path

FILE_FORMATS = ("parquet", "orc", "json", "csv")

# Parquet and ORC have built-in compression. Plain text is far larger, and gzip is widely supported.
_TEXT_FORMATS = ("json", "csv")
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_CODECS_BY_EXTENSION = {
    "gz": "gzip",
    "bz2": "bzip2",
    "deflate": "deflate",
    "lz4": "lz4",
    "snappy": "snappy",
}

# By default Spark trims CSV fields, escapes with backslashes and normalizes line endings in values.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_export(
    df: DataFrame, root: str, file_format: str, compression: str | None = None
) -> None:
    """Overwrite `<root>/events_as_<file_format>`.

    In CSV, null is written as an empty field and the empty string as `""`. JSON and CSV are
    gzipped unless `compression` specifies another codec or 'none'.
    """
    writer = df.write.mode("overwrite").format(file_format)
    if file_format in _TEXT_FORMATS:
        writer = writer.options(**_GZIP_OPTIONS)
    if file_format == "csv":
        writer = writer.options(**_LOSSLESS_CSV_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(_export_dir(root, file_format))


def read_format(spark: SparkSession, root: str, file_format: str) -> DataFrame:
    """Read an export written by `write_export`."""
    reader = spark.read.schema(EVENT_SCHEMA).format(file_format)
    if file_format == "csv":
        # Spark reads any field equal to `nullValue` as null, which by default includes `""`. With
        # a sentinel that never occurs in the data, only unquoted empty fields are null.
        reader = reader.options(
            **_LOSSLESS_CSV_OPTIONS, multiLine="true", nullValue=uuid.uuid4().hex
        )
    return reader.load(_export_dir(root, file_format))


def detect_text_compression(
    spark: SparkSession, root: str, file_format: str | None
) -> str | None:
    """Detect the codec of an existing JSON or CSV export, which downstream readers may rely on."""
    if file_format not in _TEXT_FORMATS:
        return None
    files = read_format(spark, root, file_format).inputFiles()
    return (
        _CODECS_BY_EXTENSION.get(files[0].rpartition(".")[2], "none") if files else None
    )


def export_name(file_format: str) -> str:
    """Return the export directory name for a file format."""
    return f"events_as_{file_format}"


def _export_dir(root: str, file_format: str) -> str:
    return table_path(root, export_name(file_format))
