"""Price statistics, histories and outliers. Statistics include only finite prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import event_count, sum_columns
from tillstream.functions.prices import (
    BAND_EDGES,
    band_label,
    band_number,
    to_decimal,
    is_finite,
)
from tillstream.operators.events import filter_non_empty, hour_block, timestamped_events
from tillstream.plans.joins import skew_safe_join
from tillstream.plans.ordered import with_next, with_previous
from tillstream.plans.quantiles import QUARTILES, describe_histogram, value_at
from tillstream.plans.ranking import with_cumulative_weight
from tillstream.plans.reshape import explode_records
from tillstream.plans.scratch import materialize

# Maps each `price_summary` row label to its source column in the price statistics.
_SUMMARY_ROWS = {
    "count": "price_count",
    "mean": "mean",
    "stddev": "stddev",
    "min": "min_price",
    "25%": "q1",
    "50%": "median",
    "75%": "q3",
    "max": "max_price",
}


def price_stats_approx(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute price statistics with approximate quartiles in one pass and bounded memory.

    Each quartile is an observed price, with a rank error of at most `1 / accuracy`.
    """
    quartiles = F.percentile_approx("price", list(QUARTILES.values()), accuracy)
    return events.filter(is_finite()).agg(
        F.count("*").alias("price_count"),
        F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("stddev"),
        F.min("price").alias("min_price"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("price").alias("max_price"),
    )


def price_stats_exact(events: DataFrame) -> DataFrame:
    """Like `price_stats_approx`, but with exact quartiles interpolated between adjacent prices."""
    histogram = (
        events.filter(is_finite()).groupBy("price").count().toDF("value", "weight")
    )
    return describe_histogram(histogram, []).withColumnsRenamed(
        {
            "value_count": "price_count",
            "min_value": "min_price",
            "max_value": "max_price",
        }
    )


def price_summary(events: DataFrame) -> DataFrame:
    """Unpivot the approximate price statistics into one `statistic` and `value` per row."""
    records = (
        {"statistic": label, "value": F.col(name).cast("double")}
        for label, name in _SUMMARY_ROWS.items()
    )
    return price_stats_approx(events).select(explode_records(records))


def price_distribution(
    events: DataFrame, edges: Sequence[float] = BAND_EDGES, weight: Column | None = None
) -> DataFrame:
    """Count events per price band. Missing prices form the last band; empty bands are omitted."""
    bands = events.groupBy(band_number(edges=edges).alias("band_no")).agg(
        event_count(weight)
    )
    label = band_label("band_no", edges).alias("price_range")
    return bands.select(label, "band_no", "event_count").orderBy("band_no")


def price_outliers_by_category(events: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find prices more than `iqr_multiplier` IQRs below their category's Q1 or above its Q3."""
    priced_events = filter_non_empty(events, "category_id").filter(is_finite())
    price_counts = materialize(
        priced_events.groupBy("category_id", "product_id", "price").agg(event_count())
    )
    histogram = price_counts.groupBy("category_id", F.expr("price AS value")).agg(
        *sum_columns("event_count")
    )
    n = F.col("overall")
    quartiles = (
        with_cumulative_weight(histogram, ["category_id"], ["value"], "event_count")
        .groupBy("category_id")
        .agg(
            value_at(F.ceil(n / 4) - 1).alias("q1"),
            value_at(F.ceil(n * 3 / 4) - 1).alias("q3"),
        )
    )

    def is_outside_bounds(price: Column, q1: Column, q3: Column) -> Column:
        margin = (q3 - q1) * iqr_multiplier
        return (price < q1 - margin) | (price > q3 + margin)

    # Prefer decimals: floating-point error can misclassify a price that is exactly on a bound.
    price = F.col("price")
    q1 = F.col("q1")
    q3 = F.col("q3")
    is_outlier = F.coalesce(
        is_outside_bounds(to_decimal(price), to_decimal(q1), to_decimal(q3)),
        is_outside_bounds(price, q1, q3),
    )
    side = F.when(price < q1, "low").otherwise("high").alias("side")
    return (
        skew_safe_join(price_counts, quartiles, "category_id")
        .filter(~price.between(q1, q3) & is_outlier)
        .select("category_id", "product_id", "price", side, "q1", "q3", "event_count")
    )


def product_price_history(events: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each product's lowest positive price per second."""
    priced_events = filter_non_empty(events, "product_id").filter(
        is_finite() & (F.col("price") > 0)
    )
    min_prices = (
        timestamped_events(priced_events)
        .groupBy("product_id", "second")
        .agg(F.min("price").alias("price"))
    )
    window_args = (["product_id"], ["second"], hour_block())
    changes = with_previous(min_prices, *window_args, "price").filter(
        ~F.col("price").eqNullSafe(F.col("previous.price"))
    )
    return with_next(changes, *window_args, "second").select(
        "product_id",
        F.timestamp_seconds("second").alias("valid_from"),
        F.timestamp_seconds("next.second").alias("valid_to"),
        "price",
        F.col("previous.price").alias("previous_price"),
    )
