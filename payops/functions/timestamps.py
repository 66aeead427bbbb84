"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def start_of_day(day: date | Column) -> Column:
    """Return midnight at the start of the given day."""
    return F.lit(day).cast("timestamp_ntz")


def end_of_day(day: date | Column) -> Column:
    """Return 23:59:59.000000 on the given day, the cutoff used for reporting periods."""
    return start_of_day(day) + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")


def truncate_to_day(timestamp_col: str) -> Column:
    """Truncate a timestamp column to its calendar date."""
    return F.col(timestamp_col).cast("date")


def truncate_to_week(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the Monday on or before its date."""
    return F.trunc(truncate_to_day(timestamp_col), "week")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp or date column to the first day of its month."""
    return F.trunc(truncate_to_day(timestamp_col), "month")


def subtract_days(day: date, days: int) -> date:
    """Subtract a number of days from a date."""
    return day - timedelta(days=days)


def get_next_day(day: date) -> date:
    """Return the following day."""
    return day + timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return micros_between(start_of_day(date(1970, 1, 1)), F.col(timestamp_col))
