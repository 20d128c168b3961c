"""Models trained on the event history. Those with a cutoff are evaluated on later events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.live_recommendations import refresh_recommendations
from tillstream.models import customers, pricing
from tillstream.models.anomalies import score_sessions
from tillstream.models.cart_conversion import predict_cart_conversion
from tillstream.models.categories import assign_categories
from tillstream.models.clusters import cluster_users
from tillstream.models.demand import forecast_demand
from tillstream.models.recommendations import recommend_as_of
from tillstream.plans.scratch import scratch_folder
from tillstream.sources.tables import event_topic, shop_events

CUTOFF = date(2024, 3, 4)
FORECAST_TRAINING_DAYS = (date(2024, 1, 1), date(2024, 3, 17))


def user_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity counts and behavioural segment."""
    return cluster_users(
        shop_events(spark, data_dir), scratch_folder(spark, "clusters")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per user and flag those the user later interacted with."""
    return recommend_as_of(
        shop_events(spark, data_dir), cutoff, scratch_folder(spark, "recommend")
    )


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top ten recommendations for each user active in the topic."""
    output_dir = scratch_folder(spark, "live-recommend")
    return refresh_recommendations(
        shop_events(spark, data_dir), event_topic(data_dir), output_dir
    )


def cart_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a session's purchase probability as of its first cart addition."""
    output_dir = scratch_folder(spark, "cart-conversion")
    return predict_cart_conversion(shop_events(spark, data_dir), cutoff, output_dir)


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a recently active user is inactive for the next four weeks."""
    output_dir = scratch_folder(spark, "churn")
    return customers.predict_churn(shop_events(spark, data_dir), cutoff, output_dir)


def lifetime_value_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each known user's spend over the next four weeks."""
    output_dir = scratch_folder(spark, "spend")
    return customers.predict_spend(shop_events(spark, data_dir), cutoff, output_dir)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per top-level category for the two weeks after the training period."""
    return forecast_demand(shop_events(spark, data_dir), *FORECAST_TRAINING_DAYS)


def price_sensitivity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price sensitivity of the add-to-cart rate per top-level category."""
    return pricing.price_sensitivity(shop_events(spark, data_dir))


def price_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the price that maximises expected earnings for each product."""
    return pricing.propose_prices(shop_events(spark, data_dir))


def missing_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's top-level category without using its own category codes."""
    return assign_categories(
        shop_events(spark, data_dir), scratch_folder(spark, "categories")
    )


def fraud_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score and its main contributing factor."""
    return score_sessions(
        shop_events(spark, data_dir), scratch_folder(spark, "anomalies")
    )
