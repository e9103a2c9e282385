"""Date and time expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def time_bucket(instant: ColumnOrName, hours: int) -> Column:
    """Return the timestamp's bucket index, using epoch-aligned buckets of width ``hours``."""
    micros = F.unix_micros(instant)
    bucket_width = hours * MICROS_PER_HOUR
    return integer_divide(micros - F.pmod(micros, F.lit(bucket_width)), bucket_width)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_bucket(instant, 24).cast("int"))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return F.date_sub(F.next_day(utc_date(instant), "Monday"), 7)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``."""
    return integer_divide(micros_between(start, end), MICROS_PER_SECOND)
