"""Strict numeric parsing: values that do not match the expected format become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_integer(text: Column) -> Column:
    """Parse an optional sign and one to nine digits as an ``int``, returning null for anything else."""
    return F.when(text.rlike(r"\A[+-]?[0-9]{1,9}\z"), text.try_cast("int"))


def strict_id(text: Column) -> Column:
    """Parse one to eighteen digits as a ``bigint``, returning null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def first_number(text: Column) -> Column:
    """Extract the first digit sequence as an ``int``: 0 if there is none, null on null input or overflow."""
    digits = F.regexp_extract(text, "[0-9]+", 0)
    return F.concat(F.lit("0"), digits).try_cast("int")


def whole_cents(amount: Column) -> Column:
    """Cast a monetary amount to a decimal, rounding half away from zero, so that sums do not depend on row order."""
    return amount.try_cast("decimal(18,2)")


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. Returns false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
