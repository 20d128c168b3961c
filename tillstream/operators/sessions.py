"""Session analytics. A session is a non-empty `user_session`, regardless of `user_id`.

A bot session can contain a large share of all events. To limit skew, event order is resolved per
session and hour first, and only the hourly aggregates are merged per session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import (
    event_count,
    is_event_type,
    percent,
    percentage,
    ratio,
)
from tillstream.functions.text import empty_as_null
from tillstream.functions.time import utc_date
from tillstream.operators.events import (
    filter_non_empty,
    hour_block,
    filter_by_type,
    timestamped_events,
)
from tillstream.plans.reshape import scalar_aggregate
from tillstream.schema import CART, FUNNEL_STEPS, PURCHASE, VIEW

# Matches consecutive repeats of a step. While building journeys, steps are encoded by funnel index.
_REPEATED_STEP_PATTERN = "|".join(
    f"(?<={index}){index}+" for index in range(len(FUNNEL_STEPS))
)


def session_metrics(events: DataFrame) -> DataFrame:
    """Return one row: users, sessions per user, events per session and sessions with a purchase."""
    session = F.col("session")
    user_sessions = events.groupBy(
        empty_as_null("user_id").alias("user"),
        empty_as_null("user_session").alias("session"),
    ).agg(event_count(), F.bool_or(is_event_type(PURCHASE)).alias("purchased"))
    counts = user_sessions.agg(
        F.count_distinct("user").alias("users"),
        F.count_distinct(session).alias("sessions"),
        F.sum(F.when(session.isNotNull(), F.col("event_count"))).alias("events"),
        F.count_distinct(F.when(F.col("purchased"), session)).alias(
            "purchase_sessions"
        ),
    )
    return counts.select(
        "users",
        "sessions",
        ratio("sessions", "users").alias("sessions_per_user"),
        ratio("events", "sessions").alias("events_per_session"),
        "purchase_sessions",
        percentage("purchase_sessions", "sessions").alias("purchase_session_pct"),
    )


def session_durations(events: DataFrame) -> DataFrame:
    """Return each session's duration and the seconds from its first view to the next purchase."""
    sessions = _aggregate_after_first_view(events, ["user_session"], PURCHASE)
    return sessions.select(
        "user_session",
        "event_count",
        F.timestamp_seconds("started").alias("started_at"),
        F.timestamp_seconds("ended").alias("ended_at"),
        (F.col("ended") - F.col("started")).alias("duration_seconds"),
        F.isnotnull("last_purchase").alias("purchased"),
        (F.col("followed") - F.col("first_view")).alias("seconds_to_purchase"),
    )


def ordered_session_funnel(events: DataFrame) -> DataFrame:
    """Count sessions that viewed, then carted, then purchased a product, by session start date.

    Events in the same second are treated as being in funnel order.
    """
    products = _aggregate_after_first_view(events, ["user_session", "product_id"], CART)
    sessions = products.groupBy("user_session").agg(
        F.min("started").alias("started"),
        F.bool_or(F.isnotnull("first_view")).alias("viewed"),
        F.bool_or(F.isnotnull("followed")).alias("carted"),
        F.bool_or(F.col("last_purchase") >= F.col("followed")).alias("purchased"),
    )
    daily = sessions.groupBy(
        utc_date(F.timestamp_seconds("started")).alias("session_date")
    ).agg(
        F.count("*").alias("sessions"),
        *(F.count_if(step).alias(step) for step in ("viewed", "carted", "purchased")),
    )
    return daily.withColumns(
        {
            "view_to_cart_rate": percentage("carted", "viewed"),
            "cart_to_purchase_rate": percentage("purchased", "carted"),
        }
    )


def _aggregate_after_first_view(
    events: DataFrame, keys: Sequence[str], target_type: str
) -> DataFrame:
    """Compute each key's event count and its start, end, `first_view` and `last_purchase` times.

    Times are epoch seconds. `followed` is the first `target_type` event at or after `first_view`.
    """

    def get_event_second(event_type: str) -> Column:
        return F.when(is_event_type(event_type), F.col("second"))

    next_target = F.array_min(
        F.filter("followers", lambda second: second >= F.col("first_view"))
    )
    hourly = (
        timestamped_events(filter_non_empty(events, *keys))
        .groupBy(*keys, hour_block())
        .agg(
            event_count(),
            F.min("second").alias("started"),
            F.max("second").alias("ended"),
            F.min(get_event_second(VIEW)).alias("first_view"),
            F.max(get_event_second(PURCHASE)).alias("last_purchase"),
            F.collect_set(get_event_second(target_type)).alias("followers"),
        )
    )
    # Only two of an hour's 3,600 possible timestamps are needed: the first target event, in case
    # the first view is in an earlier hour, and the first one at or after the hour's own first view.
    candidates = F.array_compact(F.array(F.array_min("followers"), next_target))
    pruned = hourly.withColumn("followers", candidates)
    merged = pruned.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"),
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.min("first_view").alias("first_view"),
        F.max("last_purchase").alias("last_purchase"),
        F.flatten(F.collect_list("followers")).alias("followers"),
    )
    return merged.withColumn("followed", next_target).drop("followers")


def session_paths(events: DataFrame) -> DataFrame:
    """Count sessions per `journey`, such as 'view>cart>view>purchase'.

    Consecutive events of one type collapse into one step. Ties within a second use funnel order.
    """

    def collapse_repeats(steps: Column) -> Column:
        return F.regexp_replace(F.array_join(steps, ""), _REPEATED_STEP_PATTERN, "")

    num_steps = len(FUNNEL_STEPS)
    step_index = F.array_position(F.lit(list(FUNNEL_STEPS)), F.col("event_type")) - 1
    sort_keys = F.sort_array(F.collect_set(F.col("second") * num_steps + step_index))
    hourly_steps = F.transform(
        sort_keys, lambda key: F.pmod(key, num_steps).cast("string")
    )
    hourly_paths = F.sort_array(F.collect_list(F.struct("hour", "steps")))
    journeys = (
        timestamped_events(
            filter_by_type(filter_non_empty(events, "user_session"), *FUNNEL_STEPS)
        )
        .groupBy("user_session", hour_block().alias("hour"))
        .agg(collapse_repeats(hourly_steps).alias("steps"))
        .groupBy("user_session")
        .agg(collapse_repeats(hourly_paths["steps"]).alias("steps"))
        .groupBy("steps")
        .agg(F.count("*").alias("sessions"))
    )

    decoded_path = F.col("steps")
    for index, name in enumerate(FUNNEL_STEPS):
        decoded_path = F.replace(decoded_path, F.lit(str(index)), F.lit(f">{name}"))
    return journeys.select(
        F.substr(decoded_path, F.lit(2)).alias("journey"),
        F.length("steps").alias("step_count"),
        "sessions",
        percent("sessions", scalar_aggregate(journeys, F.sum("sessions"))).alias(
            "session_pct"
        ),
    )
