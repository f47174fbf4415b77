"""Sets of week numbers, represented as 64-bit bitmasks.

A bitmask is built with a regular aggregate, so an enrolment's weeks are shuffled as eight bytes
regardless of its row count, and consecutive weeks can be found without a sort or window function.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    getbit,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
)

from termlens.functions.numbers import zero_if_null


def _week_bit(week: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), week)


def _shift_to_week(week_mask: Column, week: Column) -> Column:
    return call_function("shiftright", week_mask, week)


def collect_week_set(
    condition: Column | None = None, week_col: str = "num_week"
) -> Column:
    """Aggregate the weeks (1-53) of rows matching ``condition`` (default: all) into a bitmask."""
    week_bit = _week_bit(col(week_col))
    return zero_if_null(
        bit_or(week_bit if condition is None else when(condition, week_bit))
    )


def week_range_set(first_week: Column, last_week: Column) -> Column:
    """Return the bitmask of all weeks from ``first_week`` to ``last_week``, inclusive."""
    return _week_bit(last_week + 1) - _week_bit(first_week)


def exclude_weeks(week_mask: Column, excluded_mask: Column) -> Column:
    """Return the set difference of ``week_mask`` and ``excluded_mask``."""
    return week_mask.bitwiseAND(bitwise_not(excluded_mask))


def has_week(week_mask: Column, week: Column) -> Column:
    """Check whether the set contains ``week``."""
    return getbit(week_mask, week) == 1


def has_week_after(week_mask: Column, week: Column) -> Column:
    """Check whether the set contains any week later than ``week``."""
    return _shift_to_week(week_mask, week + 1) != 0


def consecutive_week_ranges(week_mask: Column) -> Column:
    """Return the ranges of consecutive weeks as an array of ``(first_week, last_week, weeks)``."""

    def count_trailing_zeros(bits: Column) -> Column:
        return bit_count(bits.bitwiseXOR(bits - 1)) - 1

    def build_range(first_week: Column) -> Column:
        length = count_trailing_zeros(
            bitwise_not(_shift_to_week(week_mask, first_week))
        )
        return struct(
            first_week.alias("first_week"),
            (first_week + length - 1).alias("last_week"),
            length.alias("weeks"),
        )

    start_mask = exclude_weeks(week_mask, shiftleft(week_mask, 1))
    candidate_weeks = sequence(
        count_trailing_zeros(start_mask), F.length(F.bin(start_mask)) - 1
    )
    return transform(
        F.filter(candidate_weeks, lambda week: has_week(start_mask, week)), build_range
    )
