"""Exact token arithmetic.

Tables store amounts as base-10 strings in base units. Calculations use 38-digit integers and fail on
overflow whether or not the session is in ANSI mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(38, 0)
BASE_UNITS_PER_TOKEN = 1e18


def zero() -> Column:
    """Return a zero literal of type ``AMOUNT``."""
    return lit(0).cast(AMOUNT)


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def to_amount(column_name: str) -> Column:
    """Cast a string column to ``AMOUNT``, raising an error on invalid or overflowing values."""
    column = col(column_name)
    cast_error = raise_error(
        concat(lit(f"{column_name} is not an amount of at most 38 digits: "), column)
    )
    return coalesce(column.try_cast(AMOUNT), when(column.isNotNull(), cast_error))


def negate(value: Column) -> Column:
    """Negate ``value``. Unary minus is avoided because it preserves only 34 digits of a decimal."""
    return zero() - value


def signed_amount(value: Column, is_credit: Column) -> Column:
    """Return ``value`` for credits and its negation otherwise."""
    return when(is_credit, value).otherwise(negate(value))


def total(value: Column | str) -> Column:
    """Compute the exact sum of a non-empty group, treating nulls as 0."""
    return coalesce(
        F.sum(coalesce_zero(value)),
        raise_error("a sum of amounts needs more than 38 digits"),
    )


def units(value: Column) -> Column:
    """Convert base units to token units without rounding."""
    return value.cast("double") / BASE_UNITS_PER_TOKEN


def to_whole_units(value: Column) -> Column:
    """Convert base units to whole tokens, rounding half to even: both 1.5 and 2.5 round to 2."""
    return rint(units(value)).cast("long")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null where ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def cast_amounts_to_string(df: DataFrame) -> DataFrame:
    """Cast every amount column to a base-10 string so that clients do not read it as a float."""
    amount_columns = [field.name for field in df.schema if field.dataType == AMOUNT]
    return df.withColumns({name: col(name).cast("string") for name in amount_columns})
