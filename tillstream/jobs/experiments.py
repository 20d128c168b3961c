"""A/B testing: assign users to variants and compare each variant with the control."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import coalesce_zero, revenue
from tillstream.operators.events import (
    filter_non_empty,
    filter_by_type,
    timestamped_events,
)
from tillstream.plans.scratch import stage
from tillstream.schema import PURCHASE, VIEW
from tillstream.sources.files import save_table

CONTROL = "control"
DURATION_DAYS = 28
# Number of hash buckets allocated to each variant, out of 256 (one byte).
TRAFFIC_SPLIT = {CONTROL: 128, "a": 64, "b": 64}


def run_experiments(
    events: DataFrame,
    experiments: Sequence[str],
    start_date: date,
    output: str,
    days: int = DURATION_DAYS,
) -> DataFrame:
    """Write variants for the period's users to `<output>/assignments` and report from that table."""
    users = _filter_to_period(events, start_date, days).select("user_id").distinct()
    assignments = save_table(assign_variants(users, experiments), output, "assignments")
    return build_experiment_report(events, assignments, start_date, days)


def assign_variants(
    users: DataFrame,
    experiments: Sequence[str],
    split: Mapping[str, int] = TRAFFIC_SPLIT,
) -> DataFrame:
    """Assign each user a `variant` per `experiment` by hash bucket.

    The bucket is the first byte of the SHA-256 of `<experiment>:<user_id>`, so any system can
    reproduce an assignment and experiments are independent of each other.
    """
    if sum(split.values()) != 256:
        raise ValueError(f"Expected shares that add up to 256, got {split}")
    digest = F.sha2(F.concat_ws(":", "experiment", "user_id"), 256)
    bucket = F.conv(digest.substr(1, 2), 16, 10).cast("int")
    upper_bounds = accumulate(split.values())
    variants = (
        F.when(bucket < bound, name) for name, bound in zip(split, upper_bounds)
    )
    experiment_users = users.select(
        F.explode(F.lit(list(experiments))).alias("experiment"), "user_id"
    )
    return experiment_users.withColumn("variant", F.coalesce(*variants))


def build_experiment_report(
    events: DataFrame,
    assignments: DataFrame,
    start_date: date,
    days: int = DURATION_DAYS,
) -> DataFrame:
    """Compute conversion and revenue per user by variant, with Welch z-scores against the control.

    `assignments` has one `variant` per `experiment` and `user_id`. A user's exposure starts at
    their first view in the period, and earlier purchases are excluded. The z-score is null for the
    control, when either group has fewer than two users, or when both have zero variance.
    """
    period_events = _filter_to_period(events, start_date, days)
    exposures = stage(
        filter_by_type(period_events, VIEW)
        .groupBy("user_id")
        .agg(F.min("second").alias("entered"))
    )
    purchases = (
        filter_by_type(period_events, PURCHASE)
        .join(exposures, "user_id")
        .filter("second >= entered")
    )
    outcomes = exposures.join(
        purchases.groupBy("user_id").agg(revenue()), "user_id", "left"
    )

    def compute_moments(value: Column) -> Column:
        variance_of_mean = F.var_samp(value) / F.count("*")
        return F.struct(F.avg(value).alias("mean"), variance_of_mean.alias("noise"))

    def compute_z_score(metric: str) -> Column:
        variant = F.col(metric)
        is_control = F.col("variant") == CONTROL
        control = F.max(F.when(is_control, variant)).over(
            Window.partitionBy("experiment")
        )
        z = F.try_divide(
            variant["mean"] - control["mean"],
            F.sqrt(variant["noise"] + control["noise"]),
        )
        return F.when(~is_control, z)

    has_purchased = F.isnotnull("revenue")
    return (
        outcomes.join(assignments, "user_id")
        .groupBy("experiment", "variant")
        .agg(
            F.count("*").alias("users"),
            F.count_if(has_purchased).alias("buyers"),
            compute_moments(has_purchased.cast("int")).alias("buying"),
            compute_moments(coalesce_zero("revenue")).alias("spending"),
        )
        .select(
            "experiment",
            "variant",
            "users",
            "buyers",
            F.col("buying.mean").alias("conversion"),
            F.col("spending.mean").alias("revenue_per_user"),
            compute_z_score("buying").alias("conversion_z"),
            compute_z_score("spending").alias("revenue_z"),
        )
    )


def _filter_to_period(events: DataFrame, start_date: date, days: int) -> DataFrame:
    end_date = start_date + timedelta(days - 1)
    return timestamped_events(filter_non_empty(events, "user_id")).filter(
        F.col("event_date").between(start_date, end_date)
    )
