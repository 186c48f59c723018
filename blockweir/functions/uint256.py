"""Aggregate functions for unsigned 256-bit integers stored as base-10 strings.

Spark decimals have a maximum precision of 38 digits and these values have up to 78, so they cannot simply be cast.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    struct,
    when,
)

from blockweir.functions.amounts import AMOUNT, total

# Four 20-digit limbs hold any value, and each limb can be summed over 10^18 rows without overflow.
_LIMBS = 4
_LIMB_DIGITS = 20


def overflows_amount(column: Column) -> Column:
    """Check whether a value is at least 10^38 and therefore overflows ``AMOUNT``."""
    return octet_length(column) > AMOUNT.precision


def numeric_min(column: Column) -> Column:
    """Return the numeric minimum of a group, ignoring nulls."""
    return F.min(_numeric_sort_key(column))["digits"]


def numeric_max(column: Column) -> Column:
    """Return the numeric maximum of a group, ignoring nulls."""
    return F.max(_numeric_sort_key(column))["digits"]


def exact_sum(column: Column) -> Column:
    """Compute a group's exact sum, which may exceed 256 bits, by summing each limb and then propagating carries."""
    padded = lpad(column, _LIMBS * _LIMB_DIGITS, "0")
    base = lit(Decimal(10**_LIMB_DIGITS))
    carry, result_limbs = lit(0), []
    for limb_index in reversed(range(_LIMBS)):
        limb_sum = (
            total(
                padded.substr(1 + limb_index * _LIMB_DIGITS, _LIMB_DIGITS).cast(AMOUNT)
            )
            + carry
        )
        result_limbs.insert(
            0, lpad((limb_sum % base).cast("string"), _LIMB_DIGITS, "0")
        )
        carry = call_function("div", limb_sum, base)
    return regexp_replace(concat(carry.cast("string"), *result_limbs), "^0+(?=.)", "")


def _numeric_sort_key(column: Column) -> Column:
    """Build a key that sorts by length, then lexicographically. Assumes values have no leading zeros."""
    return when(
        column.isNotNull(),
        struct(octet_length(column).alias("length"), column.alias("digits")),
    )
