"""Arithmetic on the portal's timezone-naive timestamps.

These helpers avoid functions that implicitly cast to the session time zone, so daylight saving
transitions never affect durations.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, next_day

MICROSECOND = timedelta(microseconds=1)


def week_end(timestamp: Column) -> Column:
    """Return the exclusive end (next Monday 00:00) of the ISO week containing ``timestamp``."""
    return next_day(timestamp.cast("date"), "Mon").cast("timestamp_ntz")


def count_whole_units(duration: Column, unit: timedelta) -> Column:
    """Return the number of complete ``unit`` intervals in ``duration``."""
    if unit <= timedelta(0):
        raise ValueError(f"a unit of time must be positive, not {unit}")
    return call_function("div", duration, lit(unit))


def time_slot(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket of size ``width`` that contains ``timestamp``."""
    return count_whole_units(
        timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), width
    )
