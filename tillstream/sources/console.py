"""Write DataFrames to the console or to text files without truncation."""

import threading
import uuid
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import quoted_col
from tillstream.sources.files import exists, move_folder, table_path

_ROWS_PER_PAGE = 1000

_print_lock = threading.Lock()


def print_rows(df: DataFrame, limit: int | None = None) -> None:
    """Print all rows, or the first `limit`, in order and without truncating values.

    Rows are fetched one partition at a time. Each page has its own header and column widths.
    """
    display_df = df if limit is None else df.limit(limit)
    rows = (
        row[0]
        for row in display_df.select(F.array(*_format_columns(df))).toLocalIterator()
    )
    page = list(islice(rows, _ROWS_PER_PAGE))
    while True:
        _print_page(df.columns, page)
        if not (page := list(islice(rows, _ROWS_PER_PAGE))):
            return


def save_rows_as_text(df: DataFrame, root: str, name: str) -> None:
    """Write a header and all rows to text files in `<root>/<name>` from the executors.

    Output is staged and moved into place once complete. The write is skipped if the directory
    exists. Values are not truncated, nor padded, since one long value would widen every line.
    """
    spark = df.sparkSession
    path = table_path(root, name)
    if not exists(spark, path):
        header = spark.range(1, numPartitions=1).select(F.lit(" | ".join(df.columns)))
        staging_path = f"{root}/_draft-{uuid.uuid4().hex[:12]}"
        header.union(df.select(F.concat_ws(" | ", *_format_columns(df)))).write.text(
            staging_path
        )
        move_folder(spark, staging_path, path)


def _format_columns(df: DataFrame) -> list[Column]:
    return [
        F.coalesce(quoted_col(name).cast("string"), F.lit("NULL"))
        for name in df.columns
    ]


def _print_page(column_names: list[str], page: list[list[str]]) -> None:
    widths = [max(map(len, column)) for column in zip(column_names, *page)]
    lines = [column_names, ["-" * width for width in widths], *page]
    with _print_lock:
        print(
            "\n".join(
                " | ".join(map(str.ljust, line, widths)).rstrip() for line in lines
            )
        )
