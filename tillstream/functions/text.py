"""String predicates, category helpers and numeric parsing, without trimming or case folding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tillstream.functions.columns import ColumnOrName, as_column

UNCATEGORIZED = "uncategorized"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
)


def non_empty(first_col: ColumnOrName, *other_cols: ColumnOrName) -> Column:
    """Return a filter condition requiring every column to be non-null and non-empty."""
    condition = as_column(first_col) != ""
    for column in other_cols:
        condition &= as_column(column) != ""
    return condition


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null or an empty string."""
    return empty_as_null(text).isNull()


def is_missing(value: ColumnOrName, data_type: DataType) -> Column:
    """Return true for null, or NaN in a floating-point column. The string 'NaN' is not missing."""
    value = as_column(value)
    if isinstance(data_type, DoubleType | FloatType):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def top_category(code: ColumnOrName = "category_code") -> Column:
    """Return the category code up to its first dot, or null if the code is null or empty."""
    return F.substring_index(empty_as_null(code), ".", 1)


def fill_missing_category(
    code: ColumnOrName = "category_code", default: str = UNCATEGORIZED
) -> Column:
    """Replace null or empty category codes with `default`."""
    return F.coalesce(empty_as_null(code), F.lit(default))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null if invalid or on overflow."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number or `NaN` as a double.

    Stricter than a cast, which also accepts padding, `1f`, hexadecimal and `Infinity`.
    """
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
