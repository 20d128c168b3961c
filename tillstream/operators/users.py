"""User behaviour across sessions. Users are identified by a non-empty `user_id`."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import floor_divide
from tillstream.functions.measures import (
    event_count,
    is_event_type,
    percentage,
    step_counts,
)
from tillstream.functions.prices import exact_sum, finite_or_null
from tillstream.functions.time import HOUR, day_start_epoch, period_index, utc_week
from tillstream.operators.events import (
    filter_non_empty,
    hour_block,
    filter_by_type,
    timestamped_events,
)
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.ordered import with_running
from tillstream.plans.ranking import with_cumulative_weight
from tillstream.plans.reshape import explode_records, scalar_aggregate
from tillstream.plans.scratch import materialize
from tillstream.schema import PURCHASE, VIEW

_TOP_SCORE = 5


def cohort_retention(events: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week, and count weekly active users and buyers."""
    user_weeks = (
        timestamped_events(filter_non_empty(events, "user_id"))
        .groupBy("user_id", utc_week().alias("week"))
        .agg(F.bool_or(is_event_type(PURCHASE)).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    activity = user_weeks.groupBy("cohort_week", week_offset).agg(
        F.count("*").alias("active_users"), F.count_if("bought").alias("buyers")
    )
    # The whole cohort is active in its first week, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return activity.select(
        "cohort_week",
        "week_offset",
        cohort_users.alias("cohort_users"),
        "active_users",
        "buyers",
    ).withColumn("retention_pct", percentage("active_users", "cohort_users"))


def user_value_segments(events: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer 1 to 5 on recency, frequency and spend (RFM) before `as_of`.

    Scores are quintiles based on the share of buyers who rank strictly lower, so ties get the
    same score. Values are compared against twelve quintile thresholds to avoid ranking the buyers.
    """
    purchases = timestamped_events(
        filter_by_type(filter_non_empty(events, "user_id"), PURCHASE)
    )
    buyers = materialize(
        purchases.filter(F.col("second") < day_start_epoch(as_of))
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("event_date")).alias("recency_days"),
            F.count("*").alias("purchases"),
            F.coalesce(exact_sum().cast("double"), F.sum(finite_or_null())).alias(
                "spend"
            ),
        )
    )
    rfm_values = {
        "recency_score": (-F.col("recency_days")).cast("double"),
        "frequency_score": F.col("purchases").cast("double"),
        "spend_score": F.col("spend"),
    }
    histogram = (
        buyers.select(
            explode_records(
                {"measure": name, "merit": value} for name, value in rfm_values.items()
            )
        )
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_cumulative_weight(
        histogram, ["measure"], ["merit"], "count"
    ).withColumn(
        "fifths_below", floor_divide(F.col("before") * _TOP_SCORE, F.col("overall"))
    )

    def get_thresholds(measure: str) -> Column:
        quintile = F.when(F.col("measure") == measure, F.col("fifths_below"))
        lower_bounds = (
            F.min(F.when(quintile >= n, F.col("merit"))) for n in range(1, _TOP_SCORE)
        )
        return F.array(*lower_bounds).alias(measure)

    def score(measure: str) -> Column:
        return (
            F.size(
                F.filter(f"thresholds.{measure}", lambda t: t <= rfm_values[measure])
            )
            + 1
        )

    return (
        buyers.withColumn(
            "thresholds",
            scalar_aggregate(ranked, F.struct(*map(get_thresholds, rfm_values))),
        )
        .select(
            *buyers.columns, *(score(measure).alias(measure) for measure in rfm_values)
        )
        .withColumn("segment", F.concat_ws("", *rfm_values))
    )


def view_to_purchase_lag(events: DataFrame) -> DataFrame:
    """For each purchase, report the buyer's prior views of the product and the time since them.

    Uses running aggregates per user and product to avoid a many-to-many join between views and
    purchases.
    """
    keys = ["user_id", "product_id"]
    valid_events = filter_non_empty(events, *keys)
    purchased_keys = filter_by_type(valid_events, PURCHASE).select(*keys).distinct()
    per_second = (
        timestamped_events(filter_by_type(valid_events, VIEW, PURCHASE))
        .groupBy(*keys, "second")
        .agg(*step_counts())
    )
    history = materialize(
        skew_safe_join(per_second.drop("carts"), purchased_keys, keys, "semi")
    )
    second = F.col("second")
    viewed_at = F.when(F.col("views") > 0, second)
    running_measures = {
        "views_before": (F.sum, "views"),
        "first_view": (F.min, viewed_at),
        "last_view": (F.max, viewed_at),
    }
    return (
        with_running(history, keys, "second", hour_block(), running_measures)
        .filter(F.col("purchases") > 0)
        .select(
            *keys,
            F.timestamp_seconds(second).alias("purchased_at"),
            F.col("purchases").alias("units"),
            "views_before",
            (second - F.col("first_view")).alias("seconds_since_first_view"),
            (second - F.col("last_view")).alias("seconds_since_last_view"),
        )
    )


def burst_activity_users(
    events: DataFrame,
    window_seconds: int = 60,
    min_events: int = 20,
    min_purchases: int = 8,
) -> DataFrame:
    """Find users with abnormally many events or purchases in any `window_seconds` window."""
    per_second = (
        timestamped_events(filter_non_empty(events, "user_id"))
        .groupBy("user_id", "second")
        .agg(event_count(), *step_counts())
    )
    # Partition each user's history into time blocks. The first seconds of each block are copied
    # to the previous block, so that windows crossing the boundary are complete.
    block_seconds = max(HOUR, window_seconds)
    lookahead = window_seconds - 1
    source_block = period_index("second", block_seconds)
    blocks = F.sequence(
        period_index(F.col("second") - lookahead, block_seconds), source_block
    )
    window = (
        Window.partitionBy("user_id", "block")
        .orderBy("second")
        .rangeBetween(0, lookahead)
    )
    window_counts = (
        per_second.withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "burst": F.sum("event_count").over(window),
                "bought": F.sum("purchases").over(window),
            }
        )
        .filter(F.col("block") == source_block)
    )
    peak_window = F.max(F.struct("burst", (-F.col("second")).alias("earliness")))
    peaks = window_counts.groupBy("user_id").agg(
        F.sum("event_count").alias("event_count"),
        peak_window["burst"].alias("peak_events"),
        F.timestamp_seconds(-peak_window["earliness"]).alias("peak_start"),
        F.max("bought").alias("peak_purchases"),
    )
    return peaks.filter(
        (F.col("peak_events") >= min_events)
        | (F.col("peak_purchases") >= min_purchases)
    )
