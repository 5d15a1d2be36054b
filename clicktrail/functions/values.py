"""Column expressions for numeric data, such as click and purchase values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.defaults import MAX_VALID_VALUE, MIN_VALID_VALUE


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values of a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def try_parse_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer. Return null for any other input."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def is_in_valid_range(value_col: str = "value") -> Column:
    """Return whether a value is within the range expected from a healthy producer."""
    return F.col(value_col).between(MIN_VALID_VALUE, MAX_VALID_VALUE)


def null_if_out_of_range(value_col: str = "value") -> Column:
    """Return the value if it is within the valid range, otherwise null."""
    return F.when(is_in_valid_range(value_col), F.col(value_col))
