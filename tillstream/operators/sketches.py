"""Approximate aggregations in bounded memory, for data too large to aggregate exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import quoted_col
from tillstream.functions.measures import (
    STEP_COLUMNS,
    event_count,
    percent,
    step_counts,
)
from tillstream.operators.events import (
    categorized_events,
    filter_non_empty,
    timestamped_events,
)
from tillstream.plans.ordered import explode_to_later_periods
from tillstream.plans.ranking import with_row_number
from tillstream.plans.reshape import aggregate_into_rows, scalar_row_count
from tillstream.plans.scratch import materialize

TRAFFIC_COLUMNS = ("product_id", "brand", "user_id", "user_session")

# 2^14 entries per sketch give a standard error of 0.8%, so a 5% error is six standard errors.
_SKETCH_SIZE_LOG2 = 14
_Z_95 = 1.96


def _distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch, hashing values first to support doubles and empty strings."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_SIZE_LOG2
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct non-null count in one scan, shuffling only sketches."""
    records = (
        {
            "column_name": name,
            "total_rows": F.count("*"),
            "distinct_estimate": F.hll_sketch_estimate(
                _distinct_sketch(quoted_col(name))
            ),
        }
        for name in df.columns
    )
    return aggregate_into_rows(df, records).withColumn(
        "distinct_pct", percent("distinct_estimate", "total_rows")
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Aggregate events that have a user into a count and a user sketch (max 16 KB) per UTC day."""
    return (
        timestamped_events(filter_non_empty(events, "user_id"))
        .groupBy("event_date")
        .agg(event_count(), _distinct_sketch(F.col("user_id")).alias("users"))
    )


def active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct users over each day's trailing windows by merging daily sketches."""
    age = F.col("age")

    def estimate_users(days: int) -> Column:
        merged = F.hll_union_agg(F.when(age < days, F.col("users")))
        return F.hll_sketch_estimate(merged).alias(f"users_{days}d")

    daily_event_count = F.sum(F.when(age == 0, F.col("event_count")))
    return (
        explode_to_later_periods(sketches, "event_date", max(window_days) - 1)
        .groupBy(F.col("target").alias("event_date"))
        .agg(daily_event_count.alias("event_count"), *map(estimate_users, window_days))
        .filter(F.isnotnull("event_count"))
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of users shared by each pair of top-level categories.

    Builds one theta sketch per category and intersects the sketches pairwise, which avoids a
    self-join on users.
    """
    sketches = (
        categorized_events(filter_non_empty(events, "user_id"))
        .groupBy("top_category")
        .agg(F.theta_sketch_agg("user_id", _SKETCH_SIZE_LOG2).alias("sketch"))
        .withColumn("users", F.theta_sketch_estimate("sketch"))
    )
    audiences = materialize(with_row_number(sketches, [], ["top_category"]))
    preceding_ranks = F.sequence(F.lit(1), F.col("place") - 1)
    exploded = audiences.filter(F.col("place") > 1).withColumn(
        "place", F.explode(preceding_ranks)
    )
    a, b = audiences.alias("a"), exploded.alias("b")
    shared_users = F.theta_sketch_estimate(F.theta_intersection("a.sketch", "b.sketch"))
    return a.join(b.hint("merge"), "place").select(
        F.col("a.top_category").alias("category_a"),
        F.col("b.top_category").alias("category_b"),
        F.col("a.users").alias("users_a"),
        F.col("b.users").alias("users_b"),
        F.least(shared_users, "a.users", "b.users").alias("shared_users"),
    )


def heavy_hitters(
    events: DataFrame,
    columns: Sequence[str] = TRAFFIC_COLUMNS,
    inverse_support: int = 100,
) -> DataFrame:
    """Find and count the non-empty values that occur in at least `1 / inverse_support` of rows.

    The first pass (Misra-Gries) keeps `2 * inverse_support` counters per column and has no false
    negatives. The second pass counts only those candidates, so the counts are exact.
    """
    candidates = events.freqItems(list(columns), support=0.5 / inverse_support).first()
    candidate_cols = (
        F.when(
            F.col(name).isin([value for value in values if value]), F.col(name)
        ).alias(name)
        for name, values in zip(columns, candidates)
    )
    return (
        events.select(*candidate_cols)
        .unpivot([], list(columns), "column_name", "heavy_value")
        .groupBy("column_name", "heavy_value")
        .agg(F.count("heavy_value").alias("count_estimate"))
        .withColumn("total_rows", scalar_row_count(events))
        .filter(F.col("count_estimate") * inverse_support >= F.col("total_rows"))
    )


def brand_funnel_from_sample(sample: DataFrame, scale_factor: int) -> DataFrame:
    """Estimate each brand's funnel, with 95% margins of error, from a `1 / scale_factor` sample."""
    sample_counts = sample.groupBy("brand").agg(
        F.count("*").alias("sample_rows"), *step_counts()
    )
    estimates = {name: F.col(name) * scale_factor for name in STEP_COLUMNS}
    return sample_counts.select(
        "brand",
        "sample_rows",
        *(estimate.alias(f"{name}_estimate") for name, estimate in estimates.items()),
        *(
            (F.sqrt(estimate * (scale_factor - 1)) * _Z_95).alias(f"{name}_margin")
            for name, estimate in estimates.items()
        ),
    )
