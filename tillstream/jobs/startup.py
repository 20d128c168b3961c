"""The startup job: profile a dataset, then generate its reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.batch_reports import run_reports
from tillstream.jobs.profile import run_profile
from tillstream.jobs.results import BatchResult

_KEY_SECTIONS = (
    "column_profile",
    "funnel_summary",
    "type_brand_counts",
    "conversion_rates",
    "quality_score",
)


def run_startup(spark: SparkSession, dataset: str, output: str) -> DataFrame:
    """Run both stages and return the row count of each report and key profile section.

    A failed stage aborts the run. Every output is fully overwritten, so a rerun recovers from that.
    """
    profile = run_profile(spark, dataset, f"{output}/profile")
    reports = run_reports(spark, dataset, f"{output}/reports")
    summaries = [
        *(_summarize_output("profile", profile, name) for name in _KEY_SECTIONS),
        *(_summarize_output("reports", reports, name) for name in reports.tables),
    ]
    return reduce(DataFrame.union, summaries)


def _summarize_output(stage: str, result: BatchResult, name: str) -> DataFrame:
    return result.tables[name].agg(
        F.lit(name).alias("output_name"),
        F.lit(stage).alias("stage"),
        F.count("*").alias("row_count"),
        F.lit(result.records_loaded).cast("bigint").alias("records_loaded"),
    )
