"""Load a CSV export into a typed table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.measures import total
from tillstream.jobs.results import ReconciliationError, write_reports
from tillstream.operators.csv_checks import validate_lines, count_verdicts
from tillstream.plans.reshape import scalar_row_count
from tillstream.plans.scratch import cached
from tillstream.schema import EVENT_COLUMNS
from tillstream.sources.csv_export import read_lines


def validate_and_load(spark: SparkSession, dataset: str, output: str) -> DataFrame:
    """Overwrite `events`, `quarantine` and `verdicts` under `output`, and return `verdicts`."""
    is_valid = F.col("verdict") == "ok"
    validated = validate_lines(read_lines(spark, dataset)).withColumn(
        "line_text", F.when(~is_valid, F.col("line_text"))
    )
    with cached(validated):
        rejected = validated.filter(~is_valid)
        tables = {
            "events": validated.filter(is_valid).select(
                *EVENT_COLUMNS, "event_timestamp"
            ),
            "quarantine": rejected.select("file_id", "line_no", "line_text", "verdict"),
            "verdicts": count_verdicts(validated),
        }
        saved = write_reports(tables, output)

    valid_count, invalid_count = (
        total(F.when(condition, F.col("line_count")))
        for condition in (is_valid, ~is_valid)
    )
    expected_counts = saved["verdicts"].agg(
        valid_count.alias("sound"), invalid_count.alias("unsound")
    )
    missing_counts = expected_counts.select(
        F.col("sound") - scalar_row_count(saved["events"]),
        F.col("unsound") - scalar_row_count(saved["quarantine"]),
    ).first()
    if any(missing_counts):
        raise ReconciliationError(
            f"Rows missing from the events and quarantine: {tuple(missing_counts)}"
        )
    return saved["verdicts"]
