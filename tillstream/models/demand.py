"""Forecast daily unit sales for each top-level category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.measures import coalesce_zero
from tillstream.operators.events import (
    categorized_events,
    filter_by_type,
    timestamped_events,
)
from tillstream.plans.scratch import materialize
from tillstream.schema import PURCHASE


def forecast_demand(
    events: DataFrame,
    train_start: date,
    train_end: date,
    horizon_days: int = 14,
    tolerance: float = 0.2,
) -> DataFrame:
    """Fit on `train_start` through `train_end`, and forecast each of the next `horizon_days`.

    The forecast is the category's linear trend times a shop-wide weekday seasonality factor. The
    output also includes actual units and a seasonal naive baseline: the same weekday of the last
    training week.

    All training days are used, but a day is downweighted as shop-wide sales deviate from that week's
    level beyond the relative `tolerance`, so promotions and outages barely affect the trend.
    """
    day, units = F.col("day"), F.col("units")
    daily_sales = (
        timestamped_events(categorized_events(filter_by_type(events, PURCHASE)))
        .filter(
            F.col("event_date").between(
                train_start, train_end + timedelta(horizon_days)
            )
        )
        .groupBy(
            "top_category", F.datediff("event_date", F.lit(train_end)).alias("day")
        )
        .agg(F.count("*").alias("units"))
    )
    day_offsets = F.sequence(F.lit((train_start - train_end).days), F.lit(horizon_days))
    series = materialize(
        daily_sales.groupBy("top_category")
        .agg(F.sum(F.when(day <= 0, units)).alias("training_units"))
        .filter(F.col("training_units") > 0)
        .select("top_category", F.explode(day_offsets).alias("day"))
        .join(daily_sales, ["top_category", "day"], "left")
        .withColumn("units", coalesce_zero(units))
    )

    def weighted_avg(value: Column) -> Column:
        weight = F.col("weight")
        category_window = Window.partitionBy("top_category")
        return F.sum(weight * value).over(category_window) / F.sum(weight).over(
            category_window
        )

    level = units / F.col("factor")
    covariance = weighted_avg(level * day) - weighted_avg(level) * weighted_avg(day)
    slope = coalesce_zero(
        F.try_divide(
            covariance, weighted_avg(day * day) - weighted_avg(day) * weighted_avg(day)
        )
    )
    forecast = (weighted_avg(level) + slope * (day - weighted_avg(day))) * F.col(
        "factor"
    )
    weekday_window = Window.partitionBy("top_category", F.pmod(day, 7))
    return (
        series.join(F.broadcast(_compute_weekday_factors(series, tolerance)), "day")
        .select(
            "top_category",
            F.date_add(F.lit(train_end), day).alias("forecast_date"),
            units.alias("actual_units"),
            F.sum(F.when(day.between(-6, 0), units))
            .over(weekday_window)
            .alias("baseline_units"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
        )
        .filter(F.col("forecast_date") > train_end)
    )


def _compute_weekday_factors(series: DataFrame, tolerance: float) -> DataFrame:
    """Return one row per day with its weekday `factor` and, for training days, its `weight`.

    The factor is the median across training weeks, so a single promotion does not distort it.
    """
    day = F.col("day")
    week_window = Window.partitionBy(F.ceil(day / 7))
    weekday_window = Window.partitionBy(F.pmod(day, 7))
    # Add-one smoothing keeps the factors near 1 for low-volume shops.
    smoothed_units = (F.sum(F.when(day <= 0, F.col("units"))) + 1).alias("units")
    units = F.col("units")
    level = F.col("level")
    median_level = F.col("usual")
    scaled_residual = (level - median_level) / (
        median_level * tolerance + F.sqrt(median_level) * 2
    )
    return (
        series.groupBy("day")
        .agg(smoothed_units)
        .withColumn("relative", units / F.avg(units).over(week_window))
        .withColumn(
            "factor", F.coalesce(F.median("relative").over(weekday_window), F.lit(1.0))
        )
        .withColumn("level", units / F.col("factor"))
        .withColumn("usual", F.median(level).over(week_window))
        .select("day", "factor", (1 / (1 + F.pow(scaled_residual, 4))).alias("weight"))
    )
