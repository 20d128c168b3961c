"""Helpers for saving and printing a job's named results."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstream.plans.parallel import map_in_parallel
from tillstream.sources.console import print_rows
from tillstream.sources.files import save_table


class BatchResult(NamedTuple):
    """A batch job's input event count and its output tables, read back from storage."""

    records_loaded: int
    tables: dict[str, DataFrame]


class ReconciliationError(RuntimeError):
    """Raised when a job's output totals do not match its input."""


def write_reports(reports: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Overwrite one Parquet directory per report under `root`, in parallel, and read them back."""
    spark = next(iter(reports.values())).sparkSession
    saved = map_in_parallel(
        spark, lambda name: save_table(reports[name], root, name), reports
    )
    return dict(zip(reports, saved))


def print_reports(
    title: str, reports: Mapping[str, DataFrame], limit: int | None = None
) -> None:
    """Print each report under its name, showing at most `limit` rows if set."""
    print(title)
    for name, report in reports.items():
        print(f"\n{name}")
        print_rows(report, limit)
