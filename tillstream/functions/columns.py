"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated only once per row when used in a projection.

    Catalyst inlines a projected expression into every filter it pushes down, which doubles the
    cost of parsing. Filters on a generator's output cannot be pushed down, so this avoids it.
    """
    return F.explode(F.array(expr))


def floor_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers and round down. The result is exact over the full 64-bit range."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)
