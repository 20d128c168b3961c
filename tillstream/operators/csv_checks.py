"""Checks of a CSV export, file by file, so that a damaged file stands out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import is_event_type, coalesce_zero
from tillstream.functions.prices import finite_or_null
from tillstream.functions.text import empty_as_null, parse_number, parse_whole_number
from tillstream.operators.events import with_timestamp
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.quantiles import describe_histogram, double_cast_residue
from tillstream.plans.scratch import materialize, stage
from tillstream.schema import EVENT_COLUMNS, FUNNEL_STEPS
from tillstream.sources.csv_export import (
    get_header_lines,
    is_blank_line,
    parse_lines,
    get_record_lines,
    split_fields,
)

# Inferred types from narrow to wide. A column has the widest type among its values.
_TYPES = ("bigint", "double", "string")
_BIGINT, _DOUBLE, _STRING = range(len(_TYPES))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Every line below a header, parsed, with a `verdict`: its first defect, or 'ok'."""
    # Staged, the headers have a known size, so the lines are not shuffled to meet a few of them.
    body = lines.filter(F.col("line_no") != 1).join(
        stage(get_header_lines(lines)), "file_id", "left"
    )
    verdict = (
        F.when(is_blank_line(), "blank")
        .when(F.col("line_text") == F.col("header"), "repeated_header")
        .when(~F.col("has_nine_fields"), "field_count")
        .when(F.isnull("event_timestamp"), "bad_time")
        .when(F.isnull("event_type") | ~is_event_type(*FUNNEL_STEPS), "bad_type")
        .when(finite_or_null().isNull(), "bad_price")
        .when(F.isnull("user_id"), "missing_user")
        .otherwise("ok")
    )
    return with_timestamp(parse_lines(body)).select(
        *lines.columns, verdict.alias("verdict"), *EVENT_COLUMNS, "event_timestamp"
    )


def count_verdicts(checked: DataFrame) -> DataFrame:
    """Per file and verdict: the number of lines, and where to find the first."""
    return checked.groupBy("file_id", "verdict").agg(
        F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def inferred_profile(lines: DataFrame) -> DataFrame:
    """Per file and header column: the inferred type and, for numbers, their exact statistics.

    Files may differ in their columns. All of them are profiled in one pass, which reduces the
    cells to a histogram of their numbers; text is only counted.
    """
    column = ["file_id", "position"]
    cells = (
        get_record_lines(lines)
        .select(
            "file_id", F.posexplode(split_fields("line_text")).alias("position", "text")
        )
        .filter(F.col("text") != "")
        .withColumn("whole", parse_whole_number("text"))
        .withColumn(
            "number", F.coalesce(F.col("whole").cast("double"), parse_number("text"))
        )
    )
    kind = (
        F.when(F.isnotnull("whole"), _BIGINT)
        .when(F.isnotnull("number"), _DOUBLE)
        .otherwise(_STRING)
    )
    histogram = materialize(
        cells.groupBy(
            *column,
            finite_or_null("number").alias("value"),
            double_cast_residue(F.col("whole")).alias("residue"),
        ).agg(F.count("*").alias("weight"), F.max(kind).alias("kind"))
    )
    kinds = histogram.groupBy(*column).agg(
        F.max("kind").alias("kind"), F.sum("weight").alias("filled")
    )
    is_numeric = F.col("kind") != _STRING
    numbers = skew_safe_join(
        histogram.dropna(subset="value"), kinds.filter(is_numeric), column, "semi"
    )
    statistics = describe_histogram(numbers, column)

    names = get_header_lines(lines).select(
        "file_id", F.posexplode(split_fields("header")).alias("position", "name")
    )
    value_count = F.when(is_numeric, F.col("value_count")).otherwise(F.col("filled"))
    return (
        names.join(kinds, column, "left")
        .join(statistics, column, "left")
        .select(
            "file_id",
            (F.col("position") + 1).alias("column_no"),
            empty_as_null("name").alias("column_name"),
            F.get(F.lit(list(_TYPES)), F.coalesce("kind", F.lit(_STRING))).alias(
                "inferred_type"
            ),
            coalesce_zero(value_count).alias("value_count"),
            *statistics.drop(*column, "value_count").columns,
        )
    )
