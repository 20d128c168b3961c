"""Session anomaly scoring for prioritizing fraud review.

The model is the empirical distribution of each feature over all sessions. A feature's surprisal is
the negative log of the fraction of sessions with an equal or higher value, and a session's score is
the sum of its surprisals (based on Li et al., "ECOD", 2022). The method is unsupervised, is robust
to outliers, and identifies the top contributing feature.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import (
    FUNNEL_COLUMNS,
    funnel_measures,
    coalesce_zero,
    sum_columns,
)
from tillstream.functions.text import empty_as_null
from tillstream.functions.time import MINUTE, period_index
from tillstream.operators.events import filter_non_empty, timestamped_events
from tillstream.plans.reshape import explode_records, scalar_aggregate, to_struct_array
from tillstream.plans.scratch import materialize
from tillstream.sources.files import save_table

SESSION_FEATURES = (
    "event_count",
    "events_per_minute",
    "users",
    "purchases",
    "unseen_purchases",
    "revenue",
)

# Features are binned on a log scale, which bounds the model size regardless of the data.
_BINS_PER_DOUBLING = 3


def score_sessions(events: DataFrame, output: str) -> DataFrame:
    """Return each session's `SESSION_FEATURES`, `anomaly_score` and `main_reason`.

    `events_per_minute` is the count in the session's peak minute, so outlier timestamps cannot
    dilute it. `unseen_purchases` counts purchases of products that were neither viewed nor added to
    the cart in the session. The model is saved to `<output>/session_norms`.
    """
    sessions = materialize(_build_session_features(events))
    histograms = save_table(_fit_histograms(sessions), output, "session_norms")

    def surprisal_by_bin(feature: str) -> Column:
        entry = F.when(F.col("trait") == feature, F.struct("bin", "surprise"))
        return F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(feature)

    surprisals = to_struct_array(
        {"surprise": F.col(f"norms.{feature}")[_log_bin(feature)], "trait": feature}
        for feature in SESSION_FEATURES
    )
    score = F.aggregate("surprises.surprise", F.lit(0.0), lambda acc, x: acc + x)
    return (
        sessions.withColumn(
            "norms",
            scalar_aggregate(
                histograms, F.struct(*map(surprisal_by_bin, SESSION_FEATURES))
            ),
        )
        .withColumn("surprises", surprisals)
        .select(
            *sessions.columns,
            score.alias("anomaly_score"),
            F.array_max("surprises")["trait"].alias("main_reason"),
        )
    )


def _log_bin(feature: str) -> Column:
    return F.floor(F.log2(F.greatest(feature, F.lit(0)) + 1) * _BINS_PER_DOUBLING)


def _build_session_features(events: DataFrame) -> DataFrame:
    session_events = filter_non_empty(events, "user_session")
    product_funnels = session_events.groupBy(
        "user_session", "user_id", "product_id"
    ).agg(*funnel_measures())
    unseen_purchases = F.when(F.col("views") + F.col("carts") == 0, F.col("purchases"))
    sessions = product_funnels.groupBy("user_session").agg(
        *sum_columns(*FUNNEL_COLUMNS),
        F.count_distinct(empty_as_null("user_id")).alias("users"),
        coalesce_zero(F.sum(unseen_purchases)).alias("unseen_purchases"),
    )
    minute_counts = (
        timestamped_events(session_events)
        .groupBy("user_session", period_index("second", MINUTE))
        .count()
    )
    peak_rates = minute_counts.groupBy("user_session").agg(
        F.max("count").alias("events_per_minute")
    )
    session_features = sessions.join(peak_rates, "user_session", "left").fillna(
        {"events_per_minute": 0}
    )
    return session_features.select("user_session", *SESSION_FEATURES)


def _fit_histograms(sessions: DataFrame) -> DataFrame:
    bins = sessions.select(
        explode_records(
            {"trait": name, "bin": _log_bin(name)} for name in SESSION_FEATURES
        )
    )
    feature_window = Window.partitionBy("trait")
    inv_tail_prob = F.sum("count").over(feature_window) / F.sum("count").over(
        feature_window.orderBy(F.desc("bin"))
    )
    return (
        bins.groupBy("trait", "bin")
        .count()
        .withColumn("surprise", F.log(inv_tail_prob))
    )
