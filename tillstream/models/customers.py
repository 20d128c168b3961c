"""Predict each user's churn and spend after a cutoff date.

Models are trained on a snapshot taken one horizon earlier, whose labels are known by the cutoff.
Events on or after the cutoff never affect predictions; they only provide the actual outcomes.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import (
    event_count,
    coalesce_zero,
    price_for_event_type,
    step_counts,
    total,
)
from tillstream.models.fitting import fit_and_predict
from tillstream.operators.events import filter_non_empty, timestamped_events
from tillstream.plans.reshape import scalar_aggregate
from tillstream.plans.scratch import materialize
from tillstream.schema import PURCHASE
from tillstream.sources.files import save_table

HORIZON_DAYS = 28

# Activity decays exponentially so that features are comparable regardless of history length.
_HALF_LIFE_DAYS = 21


def predict_churn(
    events: DataFrame, cutoff: date, output: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the churn probability of users active in the `horizon_days` before `cutoff`.

    A user has churned if they have no events in the `horizon_days` starting at `cutoff`.
    """
    snapshots = _build_user_snapshots(events, cutoff, horizon_days)
    training_df, scoring_df = (
        users.filter(F.col("recent_events") > 0) for users in snapshots
    )
    scored = fit_and_predict(
        training_df,
        scoring_df,
        _activity_features(),
        F.col("churned"),
        f"{output}/churn_model",
    )
    probability = F.col("prediction").alias("churn_probability")
    return scored.select(
        "user_id", "recent_events", "last_seen_at", "churned", probability
    )


def predict_spend(
    events: DataFrame, cutoff: date, output: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict spend over the next `horizon_days` for all users seen before `cutoff`.

    The prediction is the purchase probability times the expected spend given a purchase. The model
    is independent of the price unit, and amounts are not capped.
    """
    training_df, scoring_df = map(
        materialize, _build_user_snapshots(events, cutoff, horizon_days)
    )
    is_buyer = F.col("actual_spend") > 0
    scored = fit_and_predict(
        training_df, scoring_df, _activity_features(), is_buyer, f"{output}/spend_model"
    )
    params = save_table(
        _fit_spend_model(training_df.filter(is_buyer)), output, "spend_amounts"
    ).first()
    conditional_spend = params.base * F.exp(
        params.power * _log_relative_spend(F.lit(params.typical))
    )
    prediction = (F.col("prediction") * conditional_spend).alias("predicted_spend")
    return scored.select("user_id", "past_spend", "actual_spend", prediction)


def _log_relative_spend(typical_spend: Column) -> Column:
    return F.log1p(F.col("faded_spend") / typical_spend)


def _fit_spend_model(buyers: DataFrame) -> DataFrame:
    """Fit `spend = base * (1 + faded_spend / typical) ^ power` and return the parameters as one row.

    The exponent is fitted in log-log space to limit the influence of bots and mistyped prices.
    `base` is then calibrated so that the predicted amounts sum to the buyers' actual spend.
    """
    log_spend = F.log("actual_spend")
    count = F.count("*")
    typical_spend = scalar_aggregate(buyers, F.exp(F.avg(log_spend)))
    buyers = materialize(
        buyers.withColumn("affluence", _log_relative_spend(typical_spend))
    )
    ridge_slope = (
        count
        * F.covar_pop("affluence", log_spend)
        / (count * F.var_pop("affluence") + 1)
    )
    exponent = buyers.agg(coalesce_zero(ridge_slope)).first()[0]
    return buyers.agg(
        F.exp(coalesce_zero(F.avg(log_spend))).alias("typical"),
        F.lit(exponent).alias("power"),
        coalesce_zero(
            F.sum("actual_spend") / F.sum(F.exp(exponent * F.col("affluence")))
        ).alias("base"),
    )


def _activity_features() -> list[Column]:
    decayed_columns = (
        "faded_days",
        "faded_event_count",
        "faded_carts",
        "faded_purchases",
    )
    return [F.log1p(name) for name in ("days_away", "days_known", *decayed_columns)]


def _build_user_snapshots(
    events: DataFrame, cutoff: date, horizon_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build user snapshots as of one horizon before `cutoff` and as of `cutoff`, in a single scan."""
    purchase_amount = F.when(F.col("price") > 0, price_for_event_type(PURCHASE))
    daily_stats = materialize(
        timestamped_events(filter_non_empty(events, "user_id"))
        .groupBy("user_id", "event_date")
        .agg(
            event_count(),
            *step_counts(),
            F.sum(purchase_amount).alias("spend"),
            F.max("event_timestamp").alias("last_seen_at"),
        )
    )
    train_cutoff = cutoff - timedelta(horizon_days)
    return _user_features_as_of(
        daily_stats, train_cutoff, horizon_days
    ), _user_features_as_of(daily_stats, cutoff, horizon_days)


def _user_features_as_of(
    daily_stats: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    age = F.col("age")
    is_past = age > 0
    is_recent = age.between(1, horizon_days)
    in_label_window = age.between(1 - horizon_days, 0)
    decay_weight = F.when(is_past, F.pow(0.5, age / _HALF_LIFE_DAYS))
    columns_to_decay = ("event_count", "carts", "purchases", "spend")
    return (
        daily_stats.withColumn("age", F.datediff(F.lit(cutoff), "event_date"))
        .groupBy("user_id")
        .agg(
            F.min(F.when(is_past, age)).alias("days_away"),
            F.least(F.max(age), F.lit(horizon_days)).alias("days_known"),
            F.max(F.when(is_past, F.col("last_seen_at"))).alias("last_seen_at"),
            total(F.when(is_recent, F.col("event_count"))).alias("recent_events"),
            total(F.when(is_past, F.col("spend"))).alias("past_spend"),
            total(decay_weight).alias("faded_days"),
            *(
                total(decay_weight * F.col(name)).alias(f"faded_{name}")
                for name in columns_to_decay
            ),
            (F.count_if(in_label_window) == 0).alias("churned"),
            total(F.when(in_label_window, F.col("spend"))).alias("actual_spend"),
        )
        .filter(F.isnotnull("days_away"))
    )
