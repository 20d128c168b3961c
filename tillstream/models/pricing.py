"""Price elasticity estimation and price optimization.

Both models regress carts per view on log price, weighted by views and with product fixed effects.
The estimates therefore reflect only within-product price changes, not differences between products.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import coalesce_zero, step_counts, sum_columns
from tillstream.functions.prices import is_finite
from tillstream.functions.text import top_category
from tillstream.operators.events import filter_non_empty, filter_by_type
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.ranking import highest_first, top_k_per_group
from tillstream.plans.reshape import scalar_aggregate
from tillstream.plans.scratch import materialize
from tillstream.schema import CART, VIEW

# Prior standard deviation of product elasticities around their category's elasticity.
_ELASTICITY_PRIOR_STDDEV = 0.5


def price_sensitivity(events: DataFrame) -> DataFrame:
    """Estimate the cart rate `slope` per top category, or null if no product was ever repriced."""
    price_points = _aggregate_by_price(
        filter_non_empty(events, "category_code")
    ).filter("views > 0")
    price_points = materialize(price_points.withColumn("trust", F.lit(1)))
    return (
        _product_moments(price_points, ["top_category", "product_id"])
        .groupBy("top_category")
        .agg(
            *sum_columns("cells", "views"),
            F.count_if(F.col("cells") > 1).alias("repriced_products"),
            F.try_divide(F.sum("xy"), F.sum("xx")).alias("slope"),
        )
    )


def propose_prices(events: DataFrame) -> DataFrame:
    """Select the historical price that maximizes cart value per view for each viewed product.

    A product's `elasticity` is shrunk towards its category's estimate, or the global estimate if it
    has no category. Shrinkage is stronger with less data. `expected_gain` is the relative change in
    value against the usual (most viewed) price. All prices are used, but are down-weighted by their
    distance from the usual price: to about a third at double or half, and to almost zero for a
    tenfold data entry error.
    """
    price_counts = materialize(_aggregate_by_price(events))
    categories = _most_viewed(
        price_counts.filter(F.isnotnull("top_category")), "top_category"
    )
    price_points = price_counts.groupBy("product_id", "price").agg(
        *sum_columns("views", "carts")
    )
    usual_prices = _most_viewed(price_points, "price").withColumnRenamed(
        "price", "usual_price"
    )
    kernel_weight = F.exp(-F.pow(F.log2("price") - F.log2("usual_price"), 2))
    price_points = materialize(
        skew_safe_join(
            price_points.filter("views > 0"), usual_prices, "product_id"
        ).withColumn("trust", kernel_weight)
    )
    products = _product_moments(price_points, ["product_id"]).join(
        categories, "product_id", "left"
    )

    def predict_value(price_col: str) -> Column:
        response = 1 + F.col("elasticity") * (
            F.log(price_col) - F.col("mean_log_price")
        )
        return F.col(price_col) * F.greatest(response, F.lit(0.0))

    gain = F.try_divide(predict_value("price"), predict_value("usual_price")) - 1
    candidates = skew_safe_join(
        price_points.drop("views"), _with_elasticity(products), "product_id"
    )
    order = [F.desc(coalesce_zero(gain) * F.col("trust")), F.desc("trust"), "price"]
    return top_k_per_group(candidates, ["product_id"], order, 1).select(
        "product_id",
        "top_category",
        "views",
        "usual_price",
        "lowest_price",
        "highest_price",
        "elasticity",
        F.col("price").alias("proposed_price"),
        gain.alias("expected_gain"),
    )


def _aggregate_by_price(events: DataFrame) -> DataFrame:
    """Count views and carts per top category, product and price."""
    priced_events = filter_non_empty(events, "product_id").filter(
        is_finite() & (F.col("price") > 0)
    )
    return (
        filter_by_type(priced_events, VIEW, CART)
        .groupBy(top_category().alias("top_category"), "product_id", "price")
        .agg(*step_counts())
        .drop("purchases")
    )


def _most_viewed(price_points: DataFrame, column: str) -> DataFrame:
    views = price_points.groupBy("product_id", column).agg(*sum_columns("views"))
    most_viewed = top_k_per_group(
        views, ["product_id"], highest_first("views", column), 1
    )
    return most_viewed.select("product_id", column)


def _with_elasticity(products: DataFrame) -> DataFrame:
    # Cart counts are roughly Poisson, so the elasticity `xy / evidence` has precision `evidence`.
    products = materialize(products.withColumn("evidence", F.expr("xx * cart_rate")))
    prior_precision = _ELASTICITY_PRIOR_STDDEV**-2
    # The prior mean is -1 (unit elasticity), at which no price change increases the value.
    pooled_elasticity = (F.sum("xy") - prior_precision) / (
        F.sum("evidence") + prior_precision
    )
    categories = products.groupBy("top_category").agg(pooled_elasticity.alias("pooled"))
    prior_mean = F.coalesce("pooled", scalar_aggregate(products, pooled_elasticity))
    posterior_mean = (F.col("xy") + prior_mean * prior_precision) / (
        F.col("evidence") + prior_precision
    )
    return skew_safe_join(products, categories, "top_category", "left").withColumn(
        "elasticity", posterior_mean
    )


def _product_moments(price_points: DataFrame, product_keys: Sequence[str]) -> DataFrame:
    """Compute weighted means and centered sums of squares (`xx`) and cross-products (`xy`) per product."""
    weight = F.col("views") * F.col("trust")
    means = price_points.groupBy(*product_keys).agg(
        (F.sum(weight * F.log("price")) / F.sum(weight)).alias("mean_log_price"),
        (F.sum(F.col("carts") * F.col("trust")) / F.sum(weight)).alias("cart_rate"),
        F.count("*").alias("cells"),
    )
    dx = F.when(F.col("cells") > 1, F.log("price") - F.col("mean_log_price")).otherwise(
        0.0
    )
    dy = F.col("carts") / F.col("views") - F.col("cart_rate")
    return (
        skew_safe_join(price_points, means, list(product_keys))
        .groupBy(*means.columns)
        .agg(
            *sum_columns("views"),
            F.min("price").alias("lowest_price"),
            F.max("price").alias("highest_price"),
            F.sum(weight * dx * dx).alias("xx"),
            F.sum(weight * dx * dy).alias("xy"),
        )
    )
