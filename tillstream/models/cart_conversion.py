"""Predict whether a session will convert to a purchase, as of its first add-to-cart event."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import (
    STEP_COLUMNS,
    is_event_type,
    coalesce_zero,
    step_counts,
)
from tillstream.functions.prices import finite_or_null
from tillstream.functions.text import empty_as_null
from tillstream.functions.time import DAY, day_start_epoch, period_index
from tillstream.models.fitting import fit_and_predict
from tillstream.operators.events import (
    filter_non_empty,
    hour_block,
    filter_by_type,
    timestamped_events,
)
from tillstream.plans.ordered import with_running
from tillstream.plans.ranking import top_k_per_group
from tillstream.plans.scratch import materialize
from tillstream.schema import CART, PURCHASE, VIEW


def predict_cart_conversion(events: DataFrame, cutoff: date, output: str) -> DataFrame:
    """Train on events before `cutoff`, and score sessions whose first cart event is on or after it.

    Features are point-in-time correct: they use only the first cart events, the session's earlier
    views, and the user's prior view, cart and purchase counts.
    """
    cutoff_epoch = day_start_epoch(cutoff)
    event_epoch = F.col("second")
    cart_epoch = F.col("carted")
    purchases = (
        timestamped_events(
            filter_by_type(filter_non_empty(events, "user_session"), PURCHASE)
        )
        .groupBy("user_session")
        .agg(
            F.max(event_epoch).alias("sold"),
            F.max(F.when(event_epoch < cutoff_epoch, event_epoch)).alias("sold_known"),
        )
    )
    sessions = materialize(
        _get_first_cart_events(events).join(purchases, "user_session", "left")
    )

    def add_label(df: DataFrame, last_purchase_col: str) -> DataFrame:
        return df.withColumn(
            "purchased", (F.col(last_purchase_col) >= cart_epoch).eqNullSafe(True)
        )

    features = [
        F.col("log_price"),
        F.isnull("log_price"),
        F.log1p("items"),
        F.log1p("views_before"),
        F.isnull("views_before"),
        *(F.log1p(f"earlier_{name}") for name in STEP_COLUMNS),
        F.least(
            (coalesce_zero("earlier_purchases") + 1)
            / (coalesce_zero("earlier_carts") + 2),
            F.lit(1),
        ),
    ]
    scored = fit_and_predict(
        add_label(sessions.filter(cart_epoch < cutoff_epoch), "sold_known"),
        add_label(sessions.filter(cart_epoch >= cutoff_epoch), "sold"),
        features,
        F.col("purchased"),
        f"{output}/cart_conversion_model",
    )
    return scored.select(
        "user_session",
        F.timestamp_seconds(cart_epoch).alias("carted_at"),
        "purchased",
        F.col("prediction").alias("probability"),
    )


def _get_first_cart_events(events: DataFrame) -> DataFrame:
    """Return each session's first cart event, at epoch second `carted`, with prior-activity features."""
    cart_events = (
        timestamped_events(
            filter_by_type(filter_non_empty(events, "user_session"), CART)
        )
        .groupBy("user_session", F.col("second").alias("carted"))
        .agg(
            F.count("*").alias("items"),
            F.avg(F.log(finite_or_null())).alias("log_price"),
            F.min(empty_as_null("user_id")).alias("user_id"),
        )
    )
    first_carts = materialize(
        top_k_per_group(cart_events, ["user_session"], ["carted"], 1).drop("place")
    )
    with_history = first_carts.join(
        _build_user_history_features(events), ["user_id", "carted"], "left"
    )
    return with_history.join(
        _count_views_before_cart(events, first_carts), "user_session", "left"
    )


def _count_views_before_cart(events: DataFrame, first_carts: DataFrame) -> DataFrame:
    """Count each session's views before its first cart event, as `views_before`."""
    # Materialize first: Spark won't split a skewed join partition if a groupBy on the join key follows.
    earlier_views = materialize(
        timestamped_events(
            filter_by_type(filter_non_empty(events, "user_session"), VIEW)
        )
        .groupBy("user_session", "second")
        .count()
        .join(first_carts, "user_session")
        .filter(F.col("second") < F.col("carted"))
        .select("user_session", "count")
    )
    return earlier_views.groupBy("user_session").agg(
        F.sum("count").alias("views_before")
    )


def _build_user_history_features(events: DataFrame) -> DataFrame:
    """Count each user's prior views, carts and purchases as of each cart event time (`carted`).

    Views make up most of the data, so they are aggregated daily and only count from the next day.
    """
    end_of_day = (period_index("second", DAY) + 1) * DAY - 1
    effective_time = (
        F.when(is_event_type(VIEW), end_of_day)
        .otherwise(F.col("second"))
        .alias("second")
    )
    activity_counts = materialize(
        timestamped_events(filter_non_empty(events, "user_id"))
        .groupBy("user_id", effective_time)
        .agg(*step_counts())
    )
    running_totals = {f"earlier_{name}": (F.sum, name) for name in STEP_COLUMNS}
    return (
        with_running(
            activity_counts,
            ["user_id"],
            "second",
            hour_block(),
            running_totals,
            strictly_before=True,
        )
        .filter(F.col("carts") > 0)
        .select("user_id", F.col("second").alias("carted"), *running_totals)
    )
