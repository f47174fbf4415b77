"""Sums and exactly rounded means.

Means are rounded from their integer sum and count. Rounding a double instead would give incorrect
results for ties such as 2.675, which has no exact floating-point representation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    lit,
    lpad,
    rtrim,
    try_divide,
)


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(column))


def has_multiple_values(column: Column | str) -> Column:
    """Check for multiple distinct values in a group. Needs one shuffle, unlike a distinct count."""
    return F.min(column) != F.max(column)


def mean_half_even(total: Column, count: Column, scale: int = 2) -> Column:
    """Return ``total / count`` as a decimal with half-even rounding, or null if count is 0."""
    quotient = try_divide(total.cast("decimal(19,0)"), count.cast("decimal(19,0)"))
    return bround(quotient, scale).cast(f"decimal({10 + scale},{scale})")


def format_mean_with_decimal_comma(
    total: Column, count: Column, scale: int = 4
) -> Column:
    """Format a non-negative ``total / count`` in the export format: ``2,3333``, ``0,5`` or ``4``.

    Uses half-up rounding and strips trailing zeros.
    """
    scale_factor = lit(10**scale)
    scaled_mean = call_function("div", total * scale_factor * 2 + count, count * 2)
    integer_part = call_function("div", scaled_mean, scale_factor).cast("string")
    fractional_part = rtrim(
        lpad((scaled_mean % scale_factor).cast("string"), scale, "0"), lit("0")
    )
    return rtrim(concat(integer_part, lit(","), fractional_part), lit(","))
