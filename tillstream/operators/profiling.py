"""Data profiling. Per-column results have one row per column, regardless of the input schema.

Functions that take `df` work on any DataFrame; those that take `events` require the event columns.
"""

from collections.abc import Callable
from functools import reduce
from itertools import starmap
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, NumericType, StringType, StructField

from tillstream.functions.columns import quoted_col
from tillstream.functions.measures import percent, percentage
from tillstream.functions.prices import UNKNOWN_BAND, finite_or_null, price_band
from tillstream.functions.text import empty_as_null, is_blank, is_missing, top_category
from tillstream.operators.events import categorized_events
from tillstream.operators.reports import TOP_CATEGORIES
from tillstream.plans.quantiles import describe_histogram, double_cast_residue
from tillstream.plans.ranking import (
    highest_first,
    sort_by_measure,
    top_k,
    top_k_per_group,
)
from tillstream.plans.reshape import (
    Record,
    aggregate_into_rows,
    constant_frame,
    explode_records,
    scalar_row_count,
)

DIMENSIONS = ("event_type", "brand", "top_category")

_HIGH_PART_SCALE = 1e9


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _missing_count(field: StructField) -> Column:
    return F.count_if(is_missing(quoted_col(field.name), field.dataType))


def dataset_overview(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and column names."""
    return df.agg(
        F.count("*").alias("total_rows"),
        F.lit(len(df.columns)).alias("total_columns"),
        F.lit(", ".join(df.columns)).alias("column_names"),
    )


def schema_report(df: DataFrame) -> DataFrame:
    """Return each column's name, ordinal position, data type and nullability."""
    return constant_frame(
        df.sparkSession, starmap(_schema_record, enumerate(df.schema, 1))
    )


def _schema_record(number: int, field: StructField) -> Record:
    return {
        "column_name": field.name,
        "column_no": number,
        "data_type": field.dataType.simpleString(),
        "nullable": field.nullable,
    }


def missing_values(df: DataFrame) -> DataFrame:
    """Compute all missing-value metrics per column in one scan, without shuffling input rows.

    `null_count` includes NaN. `blank_count`, for string columns only, counts nulls and empty
    strings. `completeness_pct` is the non-null percentage, so it treats NaN and `''` as present.
    """
    records = (
        {"column_name": field.name, **_missing_measures(field)} for field in df.schema
    )
    return aggregate_into_rows(df, records)


def _missing_measures(field: StructField) -> Record:
    value = quoted_col(field.name)
    row_count = F.count("*")
    blank_count = (
        F.count_if(is_blank(value)) if _is_text(field) else F.lit(None).cast("bigint")
    )
    return {
        "total_rows": row_count,
        "null_count": _missing_count(field),
        "null_pct": percent(_missing_count(field), row_count),
        "blank_count": blank_count,
        "completeness_pct": percent(F.count(value), row_count),
    }


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    return missing_values(df).select("column_name", "null_count")


def null_percentages(df: DataFrame) -> DataFrame:
    """Return the percentage of null or NaN values in each column."""
    return missing_values(df).select("column_name", "null_pct")


def blank_counts(df: DataFrame) -> DataFrame:
    """Count the null or empty values in each string column."""
    return missing_values(df).select("column_name", "blank_count").dropna()


def completeness(df: DataFrame) -> DataFrame:
    """Return the percentage of non-null values in each column."""
    return missing_values(df).select("column_name", "completeness_pct")


def cardinality(df: DataFrame) -> DataFrame:
    """Count each column's distinct non-null values exactly. `sketches` has a cheaper estimate."""
    records = (
        {"column_name": field.name, **_distinct_measures(field)} for field in df.schema
    )
    return aggregate_into_rows(df, records)


def _distinct_measures(field: StructField) -> Record:
    count = F.count_distinct(quoted_col(field.name))
    return {"distinct_count": count, "distinct_pct": percent(count, F.count("*"))}


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's schema, missing values and cardinality in one scan."""
    records = (
        {
            **_schema_record(number, field),
            **_missing_measures(field),
            **_distinct_measures(field),
        }
        for number, field in enumerate(df.schema, 1)
    )
    return aggregate_into_rows(df, records)


def describe_columns(df: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of every column in one scan.

    Numeric statistics use finite values, or strings of 1 to 19 digits. `min_value` and `max_value`
    apply to numeric columns only. Columns that are neither numeric nor string are only counted.
    """
    # Use flat columns: the generated code for a struct of all values is too large to compile.
    projected = df.select(
        *(
            part.alias(f"{name}_{index}")
            for index, field in enumerate(df.schema)
            for name, part in {
                "value": quoted_col(field.name),
                **_number_parts(field),
            }.items()
        )
    )
    return aggregate_into_rows(
        projected, starmap(_summary_measures, enumerate(df.schema))
    )


def _summary_measures(place: int, field: StructField) -> Record:
    value, high, low = (F.col(f"{name}_{place}") for name in ("value", "high", "low"))
    total = F.sum(low)
    variance = F.var_samp(low)
    null_double = F.lit(None).cast("double")
    if _is_text(field):
        total += F.sum(high) * _HIGH_PART_SCALE
        variance += (
            F.var_samp(high) * _HIGH_PART_SCALE + F.covar_samp(high, low) * 2
        ) * _HIGH_PART_SCALE
    return {
        "column_name": field.name,
        "value_count": F.count(value),
        "number_count": F.count(low),
        "mean": F.try_divide(total, F.count(low)),
        "stddev": F.sqrt(F.abs(variance)),
        **_text_range(field, value),
        "min_value": F.min(low) if _is_numeric(field) else null_double,
        "max_value": F.max(low) if _is_numeric(field) else null_double,
    }


def describe_events(events: DataFrame) -> DataFrame:
    """Run `describe_columns`, naming the numeric min and max after price, the only numeric column."""
    renames = {"min_value": "min_price", "max_value": "max_price"}
    return describe_columns(events).withColumnsRenamed(renames)


def _number_parts(field: StructField) -> dict[str, Column]:
    """Return the number as `low`, plus `high` for strings, as 19 digits exceed double precision."""
    value = quoted_col(field.name)
    if not _is_text(field):
        number = (
            finite_or_null(value.cast("double"))
            if _is_numeric(field)
            else F.lit(None).cast("double")
        )
        return {"low": number}
    # The two comparisons short-circuit the regex for most non-numeric strings.
    is_number = (
        (F.octet_length(value) <= 19) & (value < ":") & value.rlike(r"\A[0-9]+\z")
    )
    digits = F.when(is_number, F.lpad(value, 19, "0"))
    high = digits.substr(1, 10)
    low = digits.substr(11, 9)
    return {
        "high": high.cast("bigint").cast("double"),
        "low": low.cast("bigint").cast("double"),
    }


def _text_range(field: StructField, value: Column) -> Record:
    if not _is_text(field):
        return dict.fromkeys(("min_text", "max_text"), F.lit(None).cast("string"))
    return {"min_text": F.min(value), "max_text": F.max(value)}


def describe_table(df: DataFrame) -> DataFrame:
    """Compute counts, string min/max and exact numeric statistics for every column.

    Statistics that do not apply to a column's type, or that have no input values, are null.
    """
    records = (
        {
            "column_name": field.name,
            "column_no": number,
            "total_rows": F.count("*"),
            "null_count": _missing_count(field),
            **_text_range(field, quoted_col(field.name)),
        }
        for number, field in enumerate(df.schema, 1)
    )
    return with_exact_statistics(aggregate_into_rows(df, records), df)


def with_exact_statistics(column_stats: DataFrame, df: DataFrame) -> DataFrame:
    """Compute `describe_table`, reusing the counts and string min/max in `column_stats`."""
    if not any(map(_is_numeric, df.schema)):
        df = df.sparkSession.range(0)
    numeric_stats = describe_numeric(df).drop("value_count")
    return column_stats.join(numeric_stats, "column_name", "left").select(
        "column_name",
        "column_no",
        F.col("total_rows").alias("row_count"),
        "null_count",
        *numeric_stats.columns[1:],
        "min_text",
        "max_text",
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute summary statistics and exact quartiles for numeric columns with a finite value."""
    records = [
        {
            "column_name": field.name,
            "value": finite_or_null(quoted_col(field.name).cast("double")),
            "residue": (
                double_cast_residue(quoted_col(field.name))
                if field.dataType == LongType()
                else 0
            ),
        }
        for field in df.schema
        if _is_numeric(field)
    ]
    if not records:
        raise ValueError("The table has no numeric column.")
    histogram = (
        df.select(explode_records(records))
        .filter(F.isnotnull("value"))
        .groupBy("column_name", "value", "residue")
        .agg(F.count("*").alias("weight"))
    )
    return describe_histogram(histogram, ["column_name"])


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value with its `count` and `percentage`, most frequent first."""
    counts = df.groupBy(column).count()
    return sort_by_measure(counts, "count", column).withColumn(
        "percentage", percent("count", scalar_row_count(df))
    )


def category_distribution(events: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Return the `n` most frequent top-level categories."""
    return top_k(
        categorized_events(events).groupBy("top_category").count(),
        n,
        "count",
        "top_category",
    )


def value_distributions(events: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Compute the shares of all event types, all brands and the top `n` categories in one scan."""
    counts = events.groupBy(
        "event_type", "brand", top_category().alias("top_category")
    ).count()
    return distributions_from_counts(counts, scalar_row_count(events), n)


def distributions_from_counts(
    counts: DataFrame, total_events: Column, n: int = TOP_CATEGORIES
) -> DataFrame:
    """Compute `value_distributions` from a `count` of events grouped by all `DIMENSIONS`."""
    is_category = F.col("dimension") == "top_category"
    label_counts = (
        counts.unpivot("count", list(DIMENSIONS), "dimension", "label")
        .filter(~is_category | F.isnotnull("label"))
        .groupBy("dimension", "label")
        .agg(F.sum("count").alias("event_count"))
        # Limit only categories to the top `n`: every other label gets its own ranking group.
        .withColumn("contest", F.when(~is_category, F.col("label")))
    )
    order = highest_first("event_count", "label")
    share = percent("event_count", total_events).alias("percentage")
    top_labels = top_k_per_group(label_counts, ["dimension", "contest"], order, n)
    return top_labels.select("dimension", "label", "event_count", share)


def _uniqueness_measures(
    row_count: Column, distinct_count: Callable[[str], Column]
) -> list[Column]:
    return [
        percentage(distinct_count("user_session"), row_count).alias(
            "session_uniqueness_pct"
        ),
        percentage(distinct_count("user_id"), row_count).alias("user_uniqueness_pct"),
    ]


def key_uniqueness(events: DataFrame) -> DataFrame:
    """Return the distinct session and user counts as percentages of the row count."""
    return events.agg(*_uniqueness_measures(F.count("*"), F.count_distinct))


def quality_score(events: DataFrame) -> DataFrame:
    """Build the quality scorecard: size, percentage of non-null, non-NaN cells, and uniqueness."""
    row_count = F.count("*")
    null_cells = reduce(add, map(_missing_count, events.schema))
    completeness_cols = _completeness_measures(
        row_count, F.lit(len(events.columns)), null_cells
    )
    return events.agg(
        *completeness_cols, *_uniqueness_measures(row_count, F.count_distinct)
    )


def quality_score_from_profile(profile: DataFrame) -> DataFrame:
    """Compute `quality_score` from the events' `column_profile`."""

    def get_distinct_count(name: str) -> Column:
        return F.max(F.when(F.col("column_name") == name, F.col("distinct_count")))

    row_count = F.max("total_rows")
    completeness_cols = _completeness_measures(
        row_count, F.count("*").cast("int"), F.sum("null_count")
    )
    return profile.agg(
        *completeness_cols, *_uniqueness_measures(row_count, get_distinct_count)
    )


def _completeness_measures(
    row_count: Column, column_count: Column, null_cells: Column
) -> list[Column]:
    total_cells = row_count * column_count
    return [
        row_count.alias("total_rows"),
        column_count.alias("total_columns"),
        total_cells.alias("total_cells"),
        null_cells.alias("null_cells"),
        percentage(total_cells - null_cells, total_cells).alias("completeness_score"),
    ]


def profile_drift(baseline: DataFrame, new_batch: DataFrame) -> DataFrame:
    """Measure distribution drift between a historical baseline and a new batch, per dimension.

    `distance` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    An empty input has undefined shares, so the distance is undefined too.
    """
    dimensions = {
        name: empty_as_null(name)
        for name in ("event_type", "product_id", "category_code", "brand")
    }
    dimensions["price_range"] = F.nullif(price_band(), F.lit(UNKNOWN_BAND))

    def select_dimensions(events: DataFrame, is_new: bool) -> DataFrame:
        labels = (value.alias(name) for name, value in dimensions.items())
        return events.select(F.lit(is_new).alias("is_new"), *labels)

    counts = (
        select_dimensions(baseline, False)
        .union(select_dimensions(new_batch, True))
        .unpivot("is_new", list(dimensions), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("in_base"),
            F.count_if("is_new").alias("in_new"),
        )
    )
    zero_counts = (
        {"dimension": name, "value": None, "in_base": 0, "in_new": 0}
        for name in dimensions
    )
    shares = counts.union(
        constant_frame(baseline.sparkSession, zero_counts)
    ).withColumns(
        {
            "base_share": F.try_divide("in_base", scalar_row_count(baseline)),
            "new_share": F.try_divide("in_new", scalar_row_count(new_batch)),
        }
    )
    is_null = F.isnull("value")
    return shares.groupBy("dimension").agg(
        (F.sum(F.abs(F.col("base_share") - F.col("new_share"))) / 2).alias("distance"),
        F.sum(F.when(is_null, F.col("base_share"))).alias("base_missing_share"),
        F.sum(F.when(is_null, F.col("new_share"))).alias("new_missing_share"),
        F.count_if(~is_null & (F.col("in_base") == 0)).alias("new_values"),
        F.count_if(~is_null & (F.col("in_new") == 0)).alias("absent_values"),
    )
