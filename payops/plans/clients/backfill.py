"""Resumable backfill of the daily client report table.

A checkpoint table tracks completed days. A day is recorded only after its rows are written, so
partial output from a failed run is ignored and then overwritten by the next run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.defaults import STUDY_END, STUDY_START
from payops.functions.periods import Period
from payops.jobs import job
from payops.plans.clients.daily_report import build_daily_report
from payops.sources.daily import DailyTable
from payops.sources.scratch import resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, open_tables

REPORT_TABLE = "client_daily_report"
COMPLETED_DAYS_TABLE = "client_daily_report_days"

_DAY_COLUMN = "processing_day"


def _missing_days(checkpoint: StoredTable, period: Period) -> list[date]:
    completed_days = (
        {row[_DAY_COLUMN] for row in checkpoint.read().collect()}
        if checkpoint.version
        else set()
    )
    return [day for day in period.days() if day not in completed_days]


@job
def client_daily_backfill(
    spark: SparkSession,
    source: Source,
    start: date | str = STUDY_START,
    end: date | str = STUDY_END,
    output: str | None = None,
) -> DataFrame:
    """Backfill the missing days of the daily client report and return a per-day summary.

    The summary gives the stored counts and the run that wrote each day, including empty days.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    report = DailyTable(spark, folder, REPORT_TABLE, _DAY_COLUMN)
    checkpoint = StoredTable(spark, folder, COMPLETED_DAYS_TABLE)
    period = Period.parse(start, end)
    missing_days = _missing_days(checkpoint, period)
    is_missing = F.col(_DAY_COLUMN).isin(missing_days)
    report_rows = build_daily_report(
        tables, Period(missing_days[0], missing_days[-1]) if missing_days else period
    )
    checkpoint_rows = period.calendar(spark, _DAY_COLUMN).withColumn(
        "stored_by_run", F.lit(checkpoint.version + 1)
    )
    if missing_days:
        report.replace_days(report_rows.filter(is_missing), missing_days)
        checkpoint.append(checkpoint_rows.filter(is_missing))

    counts = {
        "report_rows": F.count("*"),
        "orders_count": F.sum("orders_count"),
        "count_appeal": F.sum("count_appeal"),
    }
    stored_counts = (
        report.read(report_rows.schema)
        .groupBy(_DAY_COLUMN)
        .agg(*(c.alias(n) for n, c in counts.items()))
    )
    completed_days = checkpoint.read_or(checkpoint_rows).filter(
        F.col(_DAY_COLUMN).between(period.start, period.end)
    )
    return (
        completed_days.join(stored_counts, _DAY_COLUMN, "left")
        .fillna(0)
        .select(_DAY_COLUMN, *counts, "stored_by_run")
    )
