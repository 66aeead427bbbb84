"""Reports on ticket outcomes and the failure causes of the related invoices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.defaults import RUN_DATE, STUDY_END, STUDY_START
from payops.functions.documents import plain_integer_of
from payops.functions.measures import all_not_null
from payops.functions.periods import Period
from payops.functions.timestamps import start_of_day
from payops.jobs import job
from payops.operators.skew import salted_lookup_join
from payops.records.causes import has_error_code, with_failure_cause
from payops.records.orders import read_payins
from payops.records.tickets import (
    NO_ID,
    is_closed_by_agent,
    latest_tickets,
    outcome,
    tickets,
)
from payops.sources.scratch import materialize
from payops.sources.tables import Source, Tables, open_tables


def _closed_tickets(tables: Tables, period: Period) -> DataFrame:
    """Return the period's closed tickets that have an agent and a client, including duplicates.

    ``invoice_id`` is the integer whose string form exactly matches ``order_text``. Unless
    ``period.whole_days`` is set, the period ends at 00:00 on its last day, inclusive.
    """
    tickets_df = tickets(tables.read("ticket", period.start, period.end))
    tickets_df = tickets_df.filter(period.covers("created_at"))
    if not period.whole_days:
        tickets_df = tickets_df.filter(F.col("created_at") <= start_of_day(period.end))
    closed_tickets = tickets_df.filter(
        is_closed_by_agent() & (F.col("client_text") != NO_ID)
    )
    return closed_tickets.withColumn(
        "invoice_id", plain_integer_of(F.col("order_text"))
    )


def _get_failures_with_error_code(tables: Tables) -> DataFrame:
    """Return unsuccessful invoices that have an error code, with their failure cause."""
    failures = with_failure_cause(read_payins(tables).filter(has_error_code()), tables)
    return failures.select(
        F.col("order_id").alias("invoice_id"), "error_code", "failed_cause"
    )


@job
def latest_ticket_per_order(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    whole_days: bool = False,
) -> DataFrame:
    """Return each order's latest ticket if it falls in the year to date.

    The date filter runs after deduplication, so orders with a ticket after the period are excluded.
    """
    latest = latest_tickets(open_tables(spark, source).read("ticket"), "is_rejected")
    return latest.filter(
        Period.year_to_date(run_date, whole_days).covers("created_at")
    ).select(
        "order_id",
        "ticket_id",
        F.col("is_rejected").alias("has_decline_reason"),
        "created_at",
    )


@job
def closed_ticket_outcomes(
    spark: SparkSession,
    source: Source,
    start: date | str = STUDY_START,
    end: date | str = STUDY_END,
    whole_days: bool = False,
) -> DataFrame:
    """List the period's closed tickets with their outcome and their invoice's failure cause."""
    tables = open_tables(spark, source)
    closed_tickets = _closed_tickets(
        tables, Period.parse(start, end, whole_days)
    ).select(
        "ticket_id",
        F.col("client_text").alias("client_id"),
        outcome().alias("failed_flg"),
        F.col("order_text").alias("order_id"),
        "invoice_id",
    )
    outcomes = salted_lookup_join(
        materialize(closed_tickets),
        _get_failures_with_error_code(tables),
        ["invoice_id"],
        "left",
    )
    return outcomes.drop("invoice_id")


@job
def failed_order_causes(
    spark: SparkSession,
    source: Source,
    start: date | str = STUDY_START,
    end: date | str = STUDY_END,
    whole_days: bool = False,
) -> DataFrame:
    """Return the error code and cause of each failed invoice referenced by a closed ticket.

    The join key is the ticket's parsed ``order_id``, so padded ids also match.
    """
    tables = open_tables(spark, source)
    ticket_order_ids = _closed_tickets(
        tables, Period.parse(start, end, whole_days)
    ).select("order_id")
    failures = _get_failures_with_error_code(tables).withColumnRenamed(
        "invoice_id", "order_id"
    )
    return failures.join(ticket_order_ids.distinct(), "order_id", "left_semi")


@job
def rejected_ticket_causes(
    spark: SparkSession,
    source: Source,
    start: date | str = STUDY_START,
    end: date | str = STUDY_END,
    whole_days: bool = False,
) -> DataFrame:
    """Count rejected tickets by invoice failure cause, most frequent cause first.

    Tickets are not deduplicated, so an invoice is counted once per ticket row.
    """
    tables = open_tables(spark, source)
    closed_tickets = _closed_tickets(tables, Period.parse(start, end, whole_days))
    rejected_tickets = closed_tickets.filter(
        F.col("is_rejected") & all_not_null("invoice_id")
    )
    counts = (
        rejected_tickets.groupBy("invoice_id")
        .count()
        .join(_get_failures_with_error_code(tables), "invoice_id")
        .groupBy("failed_cause")
        .agg(F.sum("count").alias("ticket_count"))
    )
    # The unpartitioned window is safe: there is at most one row per failure cause label.
    rank = F.rank().over(Window.orderBy(F.desc("ticket_count"))).cast("bigint")
    return counts.withColumn("cause_rank", rank).orderBy("cause_rank", "failed_cause")
