"""Batch analytics job that builds the five standard reports from a CSV export."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.results import BatchResult, print_reports, write_reports
from tillstream.operators.reports import sort_report, standard_reports
from tillstream.sources.csv_export import read_events_csv


def run_reports(
    spark: SparkSession, dataset: str, output: str, limit: int | None = None
) -> BatchResult:
    """Parse the CSV once, overwrite the reports under `output` and print up to `limit` rows each."""
    record_count, reports = standard_reports(read_events_csv(spark, dataset))
    saved = write_reports(reports, output)
    print_reports(
        f"Loaded {record_count:,} records from {dataset}",
        {name: sort_report(report, name) for name, report in saved.items()},
        limit,
    )
    return BatchResult(record_count, saved)


def unpivot_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the reports into one table of `report`, `label`, `metric` and `metric_value`."""

    def unpivot_report(name: str) -> DataFrame:
        label, *metrics = reports[name].columns
        wide_df = reports[name].select(
            F.lit(name).alias("report"),
            F.col(label).alias("label"),
            *(F.col(metric).cast("double") for metric in metrics),
        )
        return wide_df.unpivot(["report", "label"], metrics, "metric", "metric_value")

    return reduce(DataFrame.union, map(unpivot_report, reports))
