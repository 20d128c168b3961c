"""Exact quantiles and moments from a histogram of `value` and `weight`.

Spark's `percentile` buffers all distinct values of a group in one task. Ranking the histogram
gives the same results with every step distributed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.measures import coalesce_zero, total
from tillstream.plans.ranking import with_cumulative_weight

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def double_cast_residue(value: Column) -> Column:
    """Return the rounding error from casting a bigint to double, or 0 for null."""
    return coalesce_zero(value - value.cast("double").try_cast("bigint"))


def value_at(position: Column) -> Column:
    """Aggregate a ranked histogram to the value at a zero-based integer position."""
    return F.max(F.when(F.col("before") <= position, F.col("value")))


def interpolated_quantile(fraction: float) -> Column:
    """Aggregate a ranked histogram to the linearly interpolated value at `fraction * (n - 1)`."""
    position = (F.col("overall") - 1) * fraction
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    alpha = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower * (1 - alpha) + upper * alpha)


def describe_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum, quartiles and maximum per key.

    The optional `residue` column holds the rounding error from casting a 19-digit value to double.
    Without it, consecutive IDs would appear to have zero variance.
    """
    if "residue" not in histogram.columns:
        histogram = histogram.withColumn("residue", F.lit(0))
    value, weight = F.col("value"), F.col("weight")
    ranked = with_cumulative_weight(
        histogram, keys, ["value", "residue"], weight, value_sum=value * weight
    )

    mean = F.col("value_sum") / F.col("overall")
    deviation = value - mean + F.col("residue")
    n = F.sum(weight)
    sum_of_squares = (
        F.sum(weight * deviation * deviation) - F.pow(F.sum(weight * deviation), 2) / n
    )
    return ranked.groupBy(*keys).agg(
        total(weight).alias("value_count"),
        F.max(mean).alias("mean"),
        F.when(n > 1, F.sqrt(F.greatest(sum_of_squares, F.lit(0.0)) / (n - 1))).alias(
            "stddev"
        ),
        F.min(value).alias("min_value"),
        *(
            interpolated_quantile(fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )
