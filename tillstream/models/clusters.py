"""Behavioural user segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import STEP_COLUMNS, step_counts
from tillstream.functions.text import empty_as_null
from tillstream.models.fitting import feature_vector
from tillstream.operators.events import filter_non_empty
from tillstream.plans.parallel import map_in_parallel
from tillstream.plans.scratch import materialize
from tillstream.sources.files import save_table

_ACTIVITY_COLUMNS = (*STEP_COLUMNS, "sessions")
_SEEDS = (1, 2, 3)


def cluster_users(events: DataFrame, output: str, k: int = 5) -> DataFrame:
    """Assign each user a `cluster_id` from log-scaled view, cart, purchase and session counts.

    Most users have the same four counts as many others, so the model is fitted on distinct points
    weighted by user count. Centroids and cluster sizes are saved to `<output>/user_clusters`.
    """
    users = materialize(
        filter_non_empty(events, "user_id")
        .groupBy("user_id")
        .agg(
            *step_counts(),
            F.count_distinct(empty_as_null("user_session")).alias("sessions"),
        )
    )
    features = feature_vector([F.log1p(name) for name in _ACTIVITY_COLUMNS])
    weighted_points = materialize(
        users.groupBy(*_ACTIVITY_COLUMNS).count().withColumn("features", features)
    )

    if weighted_points.isEmpty():
        assignments = users.withColumn("cluster_id", F.lit(0))
    else:
        # k-means converges to a local optimum, so try several seeds and keep the lowest-cost model.
        options = {"weightCol": "count", "predictionCol": "cluster_id", "solver": "row"}
        estimators = [KMeans(k=k, seed=seed, maxIter=100, **options) for seed in _SEEDS]
        models = map_in_parallel(
            events.sparkSession,
            lambda estimator: estimator.fit(weighted_points),
            estimators,
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(users.withColumn("features", features)).drop(
            "features"
        )

    centroids = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("users"),
        *(F.avg(F.log1p(name)).alias(f"log_{name}") for name in _ACTIVITY_COLUMNS),
    )
    save_table(centroids, output, "user_clusters")
    return assignments
