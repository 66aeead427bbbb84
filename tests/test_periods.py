"""Tests for date parsing, periods and their tiles (consecutive date ranges)."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from payops.functions.periods import Period, parse_date, parse_date_column
from payops.functions.timestamps import seconds_between

DATE_CASES = {
    "2025-02-15": date(2025, 2, 15),
    "2025-2-3": date(2025, 2, 3),
    "2025-02-30": date(2025, 2, 28),
    "2024-02-30": date(2024, 2, 29),
    "2025-02-00": date(2025, 2, 28),
    "2025-02-15 ": date(2025, 2, 28),
    "2025-04-" + "9" * 30: date(2025, 4, 30),
}
INVALID_DATES = [
    "2025-13-01",
    "0000-01-01",
    "2025-01-01-01",
    "01.09.2025",
    "2025-01-01\n",
    "",
]


def _make_single_column_df(spark, values, data_type="string"):
    return spark.range(1).select(
        F.explode(F.lit(values).cast(f"array<{data_type}>")).alias("at")
    )


def test_parse_date_falls_back_to_month_end_for_invalid_day():
    assert {text: parse_date(text) for text in DATE_CASES} == DATE_CASES


@pytest.mark.parametrize("text", INVALID_DATES)
def test_parse_date_rejects_input_without_valid_year_and_month(text):
    with pytest.raises(ValueError, match="no year and month"):
        parse_date(text)


def test_parse_date_column_matches_parse_date(spark):
    actual_df = _make_single_column_df(spark, [*DATE_CASES, *INVALID_DATES]).select(
        "at", parse_date_column(F.col("at"))
    )
    assert dict(actual_df.collect()) == DATE_CASES | dict.fromkeys(INVALID_DATES)


@pytest.mark.parametrize("whole_days", [False, True])
def test_tile_excludes_final_fractional_second_unless_whole_days(spark, whole_days):
    expected = {
        "2024-12-31 23:59:59.999999": False,
        "2025-01-01 00:00:00": True,
        "2025-01-06 23:59:59.5": True,
        "2025-01-07 23:59:59": True,
        "2025-01-07 23:59:59.000001": whole_days,
        "2025-01-10 23:59:59.5": whole_days,
        "2025-01-11 00:00:00": False,
    }
    period = Period.year_to_date(date(2025, 1, 10), whole_days)
    actual_df = _make_single_column_df(spark, list(expected), "timestamp_ntz").select(
        period.tiles_cover("at")
    )
    assert [row[0] for row in actual_df.collect()] == list(expected.values())


def test_reversed_period_has_no_days():
    assert Period.parse("2025-06-31", "2025-06-29").days() == []


@pytest.mark.parametrize("run_day", [9, 15])
def test_last_full_tile_returns_latest_complete_date_range(run_day):
    tile = Period.year_to_date(date(2025, 9, run_day)).last_full_tile()
    assert (tile.start, tile.end) == (date(2025, 9, 3), date(2025, 9, 9))


def test_seconds_between_ignores_session_time_zone_dst(spark):
    before, after = (
        F.lit(f"2025-03-09 {t}").cast("timestamp_ntz") for t in ("01:00", "04:00")
    )
    assert spark.range(1).select(seconds_between(before, after)).first()[0] == 3 * 3600
