"""Reporting periods, their fixed-length intervals (tiles), and lenient date parsing."""

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.timestamps import truncate_to_day, end_of_day, start_of_day

INTERVAL_DAYS = 7

_STRICT_DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_LENIENT_DATE_PATTERN = " *([0-9]+) *- *([0-9]+) *- *([0-9]+) *"


def parse_date(text: str | date) -> date:
    """Parse year-month-day text; an invalid day or non-strict format falls back to month end."""
    if isinstance(text, date):
        return text
    date_match = re.fullmatch(_LENIENT_DATE_PATTERN, text)
    year, month, day = map(int, date_match.groups()) if date_match else (0, 0, 0)
    if not (1 <= year <= 9999 and 1 <= month <= 12):
        raise ValueError(f"{text!r} names no year and month")
    days_in_month = calendar.monthrange(year, month)[1]
    is_valid = re.fullmatch(_STRICT_DATE_PATTERN, text) and 1 <= day <= days_in_month
    return date(year, month, day if is_valid else days_in_month)


def parse_date_column(text: Column) -> Column:
    """``parse_day`` for a column; text that names no year and month gives null."""
    year, month, day = (
        F.regexp_extract(text, rf"\A{_LENIENT_DATE_PATTERN}\z", group_index).try_cast(
            "int"
        )
        for group_index in (1, 2, 3)
    )
    month_start = F.make_date(
        F.when(year.between(1, 9999), year),
        F.when(month.between(1, 12), month),
        F.lit(1),
    )
    month_end = F.last_day(month_start)
    is_valid = text.rlike(rf"\A{_STRICT_DATE_PATTERN}\z") & day.between(
        1, F.dayofmonth(month_end)
    )
    return F.when(is_valid, F.date_add(month_start, day - 1)).otherwise(month_end)


def tile_start(
    day: Column, first_day: Column, tile_days: int = INTERVAL_DAYS
) -> Column:
    """Return the start of the interval containing ``day``, aligning intervals to ``first_day``."""
    return F.date_sub(day, F.pmod(F.datediff(day, first_day), F.lit(tile_days)))


def get_interval_end(
    start: Column, last_day: Column, tile_days: int = INTERVAL_DAYS
) -> Column:
    """Return the last day of the interval beginning on ``start``, capped at ``last_day``."""
    return F.least(F.date_add(start, tile_days - 1), last_day)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``; empty if ``start`` is after ``end``.

    Reports end each period and interval at 23:59:59.000000, which excludes the rest of that
    second. Set ``whole_days`` to include it.
    """

    start: date
    end: date
    whole_days: bool = False

    @classmethod
    def parse(
        cls, start: str | date, end: str | date, whole_days: bool = False
    ) -> "Period":
        """Create a period from two dates or date strings."""
        return cls(parse_date(start), parse_date(end), whole_days)

    @classmethod
    def year_to_date(cls, run_date: date, whole_days: bool = False) -> "Period":
        """Create a period from January 1 through the run date."""
        return cls(run_date.replace(month=1, day=1), run_date, whole_days)

    def days(self) -> list[date]:
        """Return every date in the period, in order."""
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def calendar(self, spark: SparkSession, output_col: str) -> DataFrame:
        """Build a date spine for the period, with one row per day in ``output_col``."""
        offsets_df = spark.range(0, len(self.days()), numPartitions=1)
        return offsets_df.select(
            F.date_add(F.lit(self.start), F.col("id").cast("int")).alias(output_col)
        )

    def last_full_tile(self) -> "Period":
        """Return the period's last complete interval, or the preceding one if it has none."""
        end = self.end - timedelta(len(self.days()) % INTERVAL_DAYS)
        return Period(end - timedelta(INTERVAL_DAYS - 1), end, self.whole_days)

    def _is_by(self, timestamp_col: str, last_day: Column) -> Column:
        if self.whole_days:
            return F.col(timestamp_col) < start_of_day(F.date_add(last_day, 1))
        return F.col(timestamp_col) <= end_of_day(last_day)

    def covers(self, timestamp_col: str) -> Column:
        """Check whether the timestamp falls within the period."""
        return (F.col(timestamp_col) >= start_of_day(self.start)) & self._is_by(
            timestamp_col, F.lit(self.end)
        )

    def tile_start(self, timestamp_col: str, tile_days: int = INTERVAL_DAYS) -> Column:
        """Return the first day of the interval containing the timestamp."""
        return tile_start(truncate_to_day(timestamp_col), F.lit(self.start), tile_days)

    def tiles_cover(self, timestamp_col: str, tile_days: int = INTERVAL_DAYS) -> Column:
        """Check whether the timestamp falls within one of the period's intervals."""
        last_day = get_interval_end(
            self.tile_start(timestamp_col, tile_days), F.lit(self.end), tile_days
        )
        return self.covers(timestamp_col) & self._is_by(timestamp_col, last_day)
