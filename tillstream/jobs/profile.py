"""Data profiling jobs for inspecting a CSV export before it is used."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.prices import band_number
from tillstream.functions.text import top_category
from tillstream.jobs.results import BatchResult, print_reports, write_reports
from tillstream.operators import brands, funnel, prices, profiling
from tillstream.operators.csv_checks import inferred_profile
from tillstream.operators.events import sample_records
from tillstream.plans.parallel import map_in_parallel, run_in_parallel
from tillstream.plans.reshape import constant_frame
from tillstream.plans.scratch import stage
from tillstream.schema import EVENT_COLUMNS
from tillstream.sources.csv_export import (
    LINE_KEY,
    first_records,
    read_lines,
    read_numbered_events,
)
from tillstream.sources.files import save_table

# Profile sections, each mapped to the sort keys used when printing it.
SECTIONS = {
    "dataset_overview": (),
    "column_profile": ("column_no",),
    "describe_columns": (),
    "exact_statistics": ("column_no",),
    "value_distributions": ("dimension", "-event_count", "label"),
    "price_stats_approx": (),
    "price_distribution": ("band_no",),
    "type_brand_counts": ("place",),
    "funnel_summary": ("event_type",),
    "conversion_rates": (),
    "quality_score": (),
    "sample_records": (),
    "first_records": LINE_KEY,
}


def profile(spark: SparkSession, dataset: str, output: str) -> BatchResult:
    """Save all `SECTIONS` of a CSV export's profile under `output`.

    The export is parsed once, into a columnar table. Half of the sections read just the columns
    they need from it. The others are derived from those sections and one small table of counts.
    """
    numbered_events = stage(read_numbered_events(spark, dataset))
    events = numbered_events.select(*EVENT_COLUMNS)
    base_sections = {
        "column_profile": profiling.column_profile(events),
        "describe_columns": profiling.describe_events(events),
        "price_stats_approx": prices.price_stats_approx(events),
        "funnel_summary": funnel.funnel_summary(events),
        "sample_records": sample_records(numbered_events, identity=LINE_KEY).drop(
            *LINE_KEY
        ),
        "first_records": first_records(spark, dataset),
    }
    saved, event_counts = run_in_parallel(
        spark,
        lambda: write_reports(base_sections, output),
        lambda: _aggregate_event_counts(events),
    )

    column_stats = saved["column_profile"]
    count = F.col("count")
    record_count = column_stats.first().total_rows
    total_rows = F.lit(record_count).cast("bigint")
    schema_info = {
        "total_columns": len(EVENT_COLUMNS),
        "column_names": ", ".join(EVENT_COLUMNS),
    }
    ranges = saved["describe_columns"].select("column_name", "min_text", "max_text")
    stats_with_ranges = column_stats.join(ranges, "column_name")
    derived_sections = {
        "dataset_overview": constant_frame(
            spark, [{"total_rows": total_rows, **schema_info}]
        ),
        "exact_statistics": profiling.with_exact_statistics(stats_with_ranges, events),
        "value_distributions": profiling.distributions_from_counts(
            event_counts, total_rows
        ),
        "price_distribution": prices.price_distribution(event_counts, weight=count),
        "type_brand_counts": brands.type_brand_counts(event_counts, count),
        "conversion_rates": funnel.conversion_rates(event_counts, count),
        "quality_score": profiling.quality_score_from_profile(column_stats),
    }
    saved |= write_reports(derived_sections, output)
    return BatchResult(record_count, {name: saved[name] for name in SECTIONS})


def _aggregate_event_counts(events: DataFrame) -> DataFrame:
    """Count events by type, brand, top category and price band, with a representative `price`."""
    labelled = events.withColumns(
        {"top_category": top_category(), "band": band_number()}
    )
    grouped = labelled.groupBy(*profiling.DIMENSIONS, "band")
    return stage(
        grouped.agg(F.count("*").alias("count"), F.min("price").alias("price"))
    )


def run_profile(
    spark: SparkSession, dataset: str, output: str, limit: int | None = None
) -> BatchResult:
    """Save the `profile` of a CSV export and print it, with an optional row `limit` per section."""
    result = profile(spark, dataset, output)
    sorted_sections = {
        name: (
            section.orderBy(*map(F.expr, SECTIONS[name])) if SECTIONS[name] else section
        )
        for name, section in result.tables.items()
    }
    print_reports(f"Profile of {dataset}", sorted_sections, limit)
    return result


def describe_tables(
    tables: Mapping[str, DataFrame], output: str, limit: int | None = None
) -> DataFrame:
    """Save each table's column statistics to `<output>/table_statistics` and print them."""

    def describe(name: str) -> DataFrame:
        return profiling.describe_table(tables[name]).select(
            F.lit(name).alias("table_name"), "*"
        )

    table_stats = map_in_parallel(
        next(iter(tables.values())).sparkSession, describe, tables
    )
    saved = save_table(reduce(DataFrame.union, table_stats), output, "table_statistics")
    sorted_stats = saved.orderBy("table_name", "column_no")
    print_reports(
        f"Described {len(tables)} tables", {"table_statistics": sorted_stats}, limit
    )
    return saved


def run_inferred_profile(spark: SparkSession, dataset: str, output: str) -> DataFrame:
    """Profile CSV files of unknown schema individually and save the result."""
    return save_table(
        inferred_profile(read_lines(spark, dataset)), output, "inferred_profile"
    )
