"""Shared helpers to fit, save, load and apply the predictive models' logistic regression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import coalesce_zero
from tillstream.plans.reshape import constant_frame, explode_records
from tillstream.plans.scratch import materialize

_PRIOR_WEIGHT = 1e-4


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into an MLlib vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*(coalesce_zero(feature.cast("double")) for feature in features))
    )


def fit_and_predict(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    model_path: str,
) -> DataFrame:
    """Fit on `training_df`, and add the expected `target` to `scoring_df` as `prediction`.

    The target is a boolean or a fraction from 0 to 1 (Papke and Wooldridge, 1996). The model is
    saved to `model_path` and reloaded, so that predictions always come from the persisted model.
    """
    fraction = target.cast("double")
    weighted_labels = [
        {"label": 1.0, "weight": fraction},
        {"label": 0.0, "weight": 1 - fraction},
    ]
    examples = training_df.select(
        feature_vector(features).alias("features"), explode_records(weighted_labels)
    )

    # A weak prior keeps the fit well defined for a new shop where one class has not been observed yet.
    zero_vector = feature_vector([F.lit(0)] * len(features))
    prior = constant_frame(
        training_df.sparkSession,
        (
            {"features": zero_vector, "label": label, "weight": _PRIOR_WEIGHT}
            for label in (0.0, 1.0)
        ),
    )
    estimator = LogisticRegression(weightCol="weight", regParam=1e-6)
    fitted_model = estimator.fit(
        materialize(examples.filter("weight > 0").union(prior))
    )
    fitted_model.write().overwrite().save(model_path)

    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        scoring_df.withColumn("features", feature_vector(features))
    )
    return scored.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("prediction")
    )
