"""Readers for the CSV event export.

An export is either CSV files (a file, a directory or a glob) or, if its path ends in `.parquet`, a
table of raw lines with the columns `file_id`, `line_no` and `line_text`. Both use the same rules:

* line 1 of each file is its header, and blank lines are skipped;
* fields map to the nine event columns by position; missing and empty fields are null, and extra
  fields are ignored;
* quotes inside a quoted field are escaped by doubling, and backslashes and spaces are literal;
* a price that is not a decimal number or `NaN` is null.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column, evaluate_once
from tillstream.functions.text import parse_number
from tillstream.plans.scratch import stage
from tillstream.schema import EVENT_COLUMNS, LINE_SCHEMA

# A file with missing line terminators parses as one very wide row, which must not fail the job.
CSV_OPTIONS = {"escape": '"', "maxColumns": "1000000"}
LINE_KEY = ("file_id", "line_no")

_STRING_SCHEMA_DDL = ", ".join(f"{name} string" for name in EVENT_COLUMNS)
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^,]*+),'


def is_line_table(path: str) -> bool:
    """Return whether the export is a Parquet table of lines rather than CSV files."""
    return path.rstrip("/").endswith(".parquet")


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export using the fixed nine-column event schema."""
    return read_events_by_file(spark, path).select(*EVENT_COLUMNS)


def read_events_by_file(spark: SparkSession, path: str) -> DataFrame:
    """Read events with their `file_id`. Filtering on it prunes the other files from the scan."""
    if is_line_table(path):
        return read_numbered_events(spark, path).drop("line_no")
    raw_df = (
        spark.read.schema(_STRING_SCHEMA_DDL)
        .options(**CSV_OPTIONS)
        .csv(path, header=True)
    )
    events = raw_df.select(_file_uri(), "*").withColumn("price", parse_number("price"))
    return events.union(
        parse_lines(_read_records_skipped_as_headers(spark, path)).select(
            events.columns
        )
    )


def read_numbered_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events keyed by `file_id` and `line_no`, which do not depend on the input splits."""
    parsed = parse_lines(get_record_lines(read_lines(spark, path)))
    return parsed.select(*LINE_KEY, *EVENT_COLUMNS)


def _read_records_skipped_as_headers(spark: SparkSession, path: str) -> DataFrame:
    """Recover the first non-blank line, which Spark skips as a header, when line 1 is blank."""
    lines = spark.read.text(path).select(
        _file_uri(),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.when(F.col("value").rlike(r"[^\x00- ]"), F.col("value")).alias("filled"),
    )
    first_non_blank = F.min_by("filled", F.when(F.isnotnull("filled"), F.col("place")))
    return (
        lines.groupBy("file_id")
        .agg(
            F.min_by("filled", "place").alias("header"),
            first_non_blank.alias("line_text"),
        )
        .filter(F.isnull("header") & F.isnotnull("line_text"))
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_id` of each file in an export without reading its lines."""
    if is_line_table(path):
        return _read_line_table(spark, path).select("file_id").distinct()
    return spark.read.format("binaryFile").load(path).select(_file_uri())


def _read_line_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def _file_uri() -> Column:
    return F.col("_metadata.file_path").alias("file_id")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read arbitrary CSV files, taking column names from the header and inferring types."""
    return spark.read.options(**CSV_OPTIONS).csv(path, header=True, inferSchema=True)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as numbered lines. For CSV files, `file_id` is the file's URI."""
    if is_line_table(path):
        return _read_line_table(spark, path)
    return _add_line_numbers(spark.read.text(path))


def first_records(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """Read the first `n` events, ordered by file and line. Only those lines are parsed."""
    first_lines = (
        get_record_lines(_read_leading_lines(spark, path, n))
        .orderBy("file_id", "line_no")
        .limit(n)
    )
    return parse_lines(first_lines).select("file_id", "line_no", *EVENT_COLUMNS)


def _read_leading_lines(spark: SparkSession, path: str, num_records: int) -> DataFrame:
    """Read numbered lines covering the first `num_records` events, skipping later CSV files."""
    if is_line_table(path):
        return _read_line_table(spark, path)
    file_limit = 1
    while True:
        files = [
            row.file_id
            for row in list_files(spark, path).orderBy("file_id").take(file_limit)
        ]
        lines = _add_line_numbers(spark.read.text(path).filter(_file_uri().isin(files)))
        if (
            len(files) < file_limit
            or get_record_lines(lines).limit(num_records).count() == num_records
        ):
            return lines
        file_limit *= 8


def _add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number lines without sorting them, offsetting each split by the preceding splits' line count.

    Split boundaries depend on the cluster size, which can change, so the files are read only once.
    """
    split_key = ["file_id", "split_start"]
    lines = stage(
        text_df.select(
            _file_uri(),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = stage(
        split_stats.select(
            *split_key, (cumulative_lines - F.col("last")).alias("shift")
        )
    )
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lines.join(offsets, split_key).select("file_id", line_no, "line_text")


def is_blank_line(line: ColumnOrName = "line_text") -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return ~as_column(line).rlike(r"[^ \t]")


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file as `header`."""
    return lines.filter(F.col("line_no") == 1).select(
        "file_id", F.col("line_text").alias("header")
    )


def get_record_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines after the header. A repeated header counts as a record."""
    return lines.filter((F.col("line_no") != 1) & ~is_blank_line())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding the nine event columns and a `has_nine_fields` flag."""
    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": "misshapen"}
    record = F.from_csv("line_text", f"{_STRING_SCHEMA_DDL}, misshapen string", options)
    return (
        lines.withColumn("record", evaluate_once(record))
        .select(*lines.columns, "record.*")
        .withColumns(
            {"price": parse_number("price"), "has_nine_fields": F.isnull("misshapen")}
        )
        .drop("misshapen")
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line of any width into an array of unquoted fields, preserving empty strings."""
    line = as_column(line)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
