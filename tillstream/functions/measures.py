"""Shared report metrics: funnel step counts, revenue and conversion rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column
from tillstream.functions.prices import finite_or_null
from tillstream.schema import CART, PURCHASE, VIEW

STEP_COLUMN_BY_EVENT_TYPE = {VIEW: "views", CART: "carts", PURCHASE: "purchases"}
STEP_COLUMNS = tuple(STEP_COLUMN_BY_EVENT_TYPE.values())
FUNNEL_COLUMNS = ("event_count", *STEP_COLUMNS, "revenue")


def is_event_type(*event_types: str) -> Column:
    """Return true where `event_type` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def event_count(weight: Column | None = None) -> Column:
    """Count rows as `event_count`, or sum `weight` for pre-aggregated input."""
    return (F.count("*") if weight is None else total(weight)).alias("event_count")


def step_counts(weight: Column | None = None) -> list[Column]:
    """Count `views`, `carts` and `purchases`, with `weight` as in `event_count`."""

    def count_step(is_step: Column) -> Column:
        return F.count_if(is_step) if weight is None else total(F.when(is_step, weight))

    return [
        count_step(is_event_type(step)).alias(name)
        for step, name in STEP_COLUMN_BY_EVENT_TYPE.items()
    ]


def price_for_event_type(event_type: str) -> Column:
    """Return the price if it is finite and the event has the given type, otherwise null."""
    return F.when(is_event_type(event_type), finite_or_null())


def revenue() -> Column:
    """Sum finite purchase prices as `revenue`, defaulting to 0 if there are none."""
    return total(price_for_event_type(PURCHASE)).alias("revenue")


def funnel_measures() -> list[Column]:
    """Return the aggregates named in `FUNNEL_COLUMNS`. All are additive across groups."""
    return [event_count(), *step_counts(), revenue()]


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum a column, defaulting to 0 if it has no non-null values."""
    return coalesce_zero(F.sum(value))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column of partial aggregates, preserving its name."""
    return [total(name).alias(name) for name in names]


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and round half up to two decimal places; return null if `denominator` is 0.

    Rounding uses integer arithmetic because a double may not represent a tie exactly.
    """
    numerator = as_column(numerator).cast("bigint")
    denominator = as_column(denominator)
    return (
        F.call_function(
            "div",
            numerator * 200 + denominator,
            F.when(denominator != 0, denominator * 2),
        )
        / 100.0
    )


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage rounded half up to two decimal places, or null if `denominator` is 0."""
    return ratio(as_column(numerator).cast("bigint") * 100, denominator)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return an unrounded percentage, or null if `denominator` is 0."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def view_rates() -> list[Column]:
    """Return view-to-cart and view-to-purchase rates. These use event counts and can exceed 100."""
    return [
        percentage("carts", "views").alias("view_to_cart_rate"),
        percentage("purchases", "views").alias("view_to_purchase_rate"),
    ]
