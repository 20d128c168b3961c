"""Column expressions for price validation, price bands and exact sums."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column

# Boundaries of the standard price bands. Lower bounds are inclusive.
BAND_EDGES = (50, 100, 200, 500, 1000)
UNKNOWN_BAND = "unknown"

# Inclusive range of plausible prices.
MIN_PRICE = 0.01
MAX_PRICE = 5000.0

_DECIMAL_TYPE = "decimal(34,18)"
_MAX_PRICE_FOR_CENTS_SUM = 100_000


def is_finite(price: ColumnOrName = "price") -> Column:
    """Return a filter condition that excludes null, NaN and infinite prices."""
    price = as_column(price)
    return (price > float("-inf")) & (price < float("inf"))


def finite_or_null(price: ColumnOrName = "price") -> Column:
    """Replace NaN and infinite prices with null so that aggregates skip them."""
    price = as_column(price)
    return F.when(is_finite(price), price)


def band_labels(edges: Sequence[float] = BAND_EDGES) -> list[str]:
    """Return the band labels in order, followed by the label for missing prices."""
    bounded_labels = [f"{low:g}-{high:g}" for low, high in pairwise([0, *edges])]
    return [*bounded_labels, f"{edges[-1]:g}+", UNKNOWN_BAND]


def band_number(
    price: ColumnOrName = "price", edges: Sequence[float] = BAND_EDGES
) -> Column:
    """Return the price's 1-based index into `band_labels`. Negative prices fall in band 1."""
    price = as_column(price)
    band_expr = F.when(price.isNull() | F.isnan(price), len(edges) + 2)
    for band_index, edge in enumerate(edges, 1):
        band_expr = band_expr.when(price < edge, band_index)
    return band_expr.otherwise(len(edges) + 1)


def band_label(band_index: ColumnOrName, edges: Sequence[float] = BAND_EDGES) -> Column:
    """Return the label for a 1-based band index."""
    return F.element_at(F.lit(band_labels(edges)), as_column(band_index))


def price_band(
    price: ColumnOrName = "price", edges: Sequence[float] = BAND_EDGES
) -> Column:
    """Return the band label for a price, such as '50-100'."""
    return band_label(band_number(price, edges), edges)


def price_flag(
    price: ColumnOrName = "price", low: float = MIN_PRICE, high: float = MAX_PRICE
) -> Column:
    """Classify a price as 'missing' (null or NaN), 'too_low', 'too_high' or 'ok'."""
    price = as_column(price)
    return (
        F.when(price.isNull() | F.isnan(price), "missing")
        .when(price < low, "too_low")
        .when(price > high, "too_high")
        .otherwise("ok")
    )


def to_decimal(price: ColumnOrName) -> Column:
    """Cast a price to decimal(34,18), returning null on overflow or loss of precision."""
    decimal = as_column(price).try_cast(_DECIMAL_TYPE)
    return F.when(decimal.cast("double") == as_column(price), decimal)


def exact_sum(price: ColumnOrName = "price") -> Column:
    """Sum finite prices as a decimal, independent of row order.

    Casting double to decimal is slow, so whole-cent prices are summed as integers and only the
    rest are cast. Returns 0 if there are no prices, and null if the sum cannot be exact.
    """
    price = as_column(price)
    cents = F.rint(price * 100)
    is_whole_cents = (F.abs(price) < _MAX_PRICE_FOR_CENTS_SUM) & (cents / 100 == price)
    other_price = F.when(~is_whole_cents, finite_or_null(price))

    cents_sum = F.try_sum(F.when(is_whole_cents, cents.try_cast("bigint")).otherwise(0))
    other_sum = F.when(F.count(other_price) == 0, 0).otherwise(
        F.try_sum(to_decimal(other_price))
    )
    total = F.try_add(cents_sum.cast("decimal(19,0)") * F.expr("0.01BD"), other_sum)
    return F.when(F.count(to_decimal(other_price)) == F.count(other_price), total)


def round_to_cents(exact_value: Column, approximate_value: Column) -> Column:
    """Round a decimal to two places, with ties away from zero, and cast it to double.

    Falls back to `approximate_value` on decimal overflow, where a double has no cent precision
    anyway.
    """
    return F.coalesce(F.round(exact_value, 2).cast("double"), approximate_value)
