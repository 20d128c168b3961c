"""Data cleaning for missing categories, invalid prices, duplicates and mixed timestamp formats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.prices import MAX_PRICE, MIN_PRICE, price_flag
from tillstream.functions.text import (
    UNCATEGORIZED,
    fill_missing_category,
    is_blank,
    top_category,
)
from tillstream.functions.time import parse_time_any, time_format_of
from tillstream.plans.slices import aggregate_in_slices
from tillstream.schema import EVENT_COLUMNS


def fill_category(events: DataFrame, default: str = UNCATEGORIZED) -> DataFrame:
    """Fill missing category codes with `default`, and add `top_category` and `was_filled`."""
    code = fill_missing_category(default=default)
    return events.withColumns(
        {
            "category_code": code,
            "top_category": top_category(code),
            "was_filled": is_blank("category_code"),
        }
    )


def flag_prices(
    events: DataFrame, min_price: float = MIN_PRICE, max_price: float = MAX_PRICE
) -> DataFrame:
    """Return events whose price is missing or outside `[min_price, max_price]`, with a `price_flag`."""
    price = F.col("price")
    flagged = events.filter(
        price.isNull() | F.isnan(price) | ~price.between(min_price, max_price)
    )
    return flagged.withColumn("price_flag", price_flag(price, min_price, max_price))


def count_event_copies(events: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct event. Null equals null, and NaN equals NaN."""
    return aggregate_in_slices(events, EVENT_COLUMNS, F.count("*").alias("copies"))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Return the events that occur more than once, with their number of `copies`."""
    return count_event_copies(events).filter(F.col("copies") > 1)


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate events on all nine event columns, comparing values as in `count_event_copies`."""
    return count_event_copies(events).drop("copies")


def parse_distinct_times(events: DataFrame) -> DataFrame:
    """Return each distinct `event_time` with its format, parsed timestamp and row count."""
    time_counts = events.groupBy("event_time").agg(F.count("*").alias("row_count"))
    return time_counts.select(
        "event_time",
        time_format_of("event_time").alias("time_format"),
        parse_time_any("event_time").alias("event_timestamp"),
        "row_count",
    )
