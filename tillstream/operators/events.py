"""Filter events by type, category or timestamp, sample them, or query them with SQL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import evaluate_once, quoted_col
from tillstream.functions.measures import is_event_type
from tillstream.functions.text import non_empty, top_category
from tillstream.functions.time import HOUR, parse_event_time, period_index, utc_date
from tillstream.plans.reshape import scalar_row_count
from tillstream.schema import EVENT_COLUMNS

EVENTS_VIEW = "ecommerce_events"
PARQUET_ROW_ID_COLUMNS = (
    "_metadata.file_name",
    "_metadata.file_size",
    "_metadata.row_index",
)


def filter_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events of the given types. Matching is case- and whitespace-sensitive."""
    return events.filter(is_event_type(*event_types))


def filter_non_empty(events: DataFrame, *columns: str) -> DataFrame:
    """Drop events in which any of the given string columns is null or empty."""
    return events.filter(non_empty(*columns))


def categorized_events(events: DataFrame) -> DataFrame:
    """Keep events that have a category code, and add `top_category`."""
    return filter_non_empty(events, "category_code").withColumn(
        "top_category", top_category()
    )


def with_timestamp(events: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Add `event_timestamp` from `timestamp`, or by parsing `event_time` (null if unparseable)."""
    timestamp = parse_event_time() if timestamp is None else timestamp
    return events.withColumn("event_timestamp", evaluate_once(timestamp))


def timestamped_events(events: DataFrame, timestamp: Column | None = None) -> DataFrame:
    """Keep events that have a valid timestamp, and add three time columns.

    The columns are `event_timestamp`, `event_date` (UTC) and `second` (Unix epoch seconds).
    """
    valid_events = with_timestamp(events, timestamp).filter(
        F.isnotnull("event_timestamp")
    )
    return valid_events.withColumns(
        {"event_date": utc_date(), "second": F.unix_seconds("event_timestamp")}
    )


def hour_block() -> Column:
    """Return the hourly bucket of a timestamped event, used to partition a hot key's history."""
    return period_index("second", HOUR)


def events_sql(events: DataFrame, statement: str) -> DataFrame:
    """Register the nine event columns as the temp view `ecommerce_events` and run a SQL statement."""
    events.select(*EVENT_COLUMNS).createOrReplaceTempView(EVENTS_VIEW)
    return events.sparkSession.sql(statement)


def bernoulli_sample(
    df: DataFrame,
    fraction: float,
    seed: int,
    identity: Sequence[str] = PARQUET_ROW_ID_COLUMNS,
) -> DataFrame:
    """Sample each row with probability `fraction`, by hashing the seed and the `identity` columns.

    The sample is independent of input partitioning and needs no shuffle. The default `identity`
    works for any DataFrame read from Parquet, and distinguishes duplicate rows.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / 2**53
    return df.filter(uniform_hash < fraction)


def sample_records(
    df: DataFrame,
    fraction: float = 0.01,
    n: int = 5,
    seed: int = 1,
    identity: Sequence[str] = PARQUET_ROW_ID_COLUMNS,
) -> DataFrame:
    """Return up to `n` rows of a `bernoulli_sample`, with its total row count as `sample_size`."""
    sample = bernoulli_sample(df, fraction, seed, identity)
    columns = [quoted_col(name) for name in df.columns]
    preview = sample.orderBy(F.xxhash64(F.lit(seed), *columns), *columns).limit(n)
    return preview.withColumn("sample_size", scalar_row_count(sample))
