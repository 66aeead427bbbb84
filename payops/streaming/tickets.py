"""Streaming jobs that track tickets and match them to invoices."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null
from payops.functions.timestamps import truncate_to_day, seconds_between
from payops.jobs import job
from payops.operators.latest import order_by_time_then_id, get_latest_per_key
from payops.operators.skew import HotKeys
from payops.records.orders import payins
from payops.records.tickets import tickets
from payops.sources.scratch import resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, open_tables
from payops.streaming.running import (
    batch_metadata,
    includes_batch,
    run_upsert_stream,
    run_stream,
)

_INVOICE_COLUMNS = ["order_id", "payer_id", "client_id", "amount"]


@job
def stream_latest_ticket(
    spark: SparkSession,
    source: Source,
    every_seconds: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain each order's latest ticket and ticket count, deduplicating by ticket ID."""
    has_decline_reason = F.col("is_rejected").alias("has_decline_reason")
    unique_tickets = (
        tickets(open_tables(spark, source).stream("ticket"))
        .filter(all_not_null("order_id"))
        .select("order_id", "ticket_id", "status_id", "created_at", has_decline_reason)
        .dropDuplicates(["ticket_id"])
    )
    ordering = order_by_time_then_id("created_at", "ticket_id")
    latest = get_latest_per_key(
        unique_tickets, ["order_id"], ordering, tickets=F.count("*")
    )
    table = StoredTable(
        spark, resolve_output_folder(spark, output), "latest_tickets", ["order_id"]
    )
    return run_upsert_stream(latest, table, every_seconds)


def _find_new_matches(
    events: DataFrame, batch_id: int, max_delay: timedelta
) -> DataFrame:
    """Return the matches whose later side arrived in this batch, so each is emitted exactly once.

    Only rows created within ``max_delay`` of the batch's days are read. Every file is sorted by
    day, so its other pages are skipped even when it contains late-arriving rows.
    """
    batch_days = (
        events.filter(F.col("batch") == batch_id).select("day").distinct().collect()
    )
    margin_days = math.ceil(max_delay / timedelta(days=1))
    scan_days = {
        day + n for (day,) in batch_days for n in range(-margin_days, margin_days + 1)
    }
    candidates = events.filter(F.col("day").isin(sorted(scan_days)))

    ticket_rows = candidates.filter(all_not_null("ticket_id"))
    unique_tickets = ticket_rows.groupBy(
        "ticket_id", "order_id", "rejected", F.col("created_at").alias("raised_at")
    ).agg(F.min("batch").alias("ticket_batch"))
    invoices = candidates.filter(~all_not_null("ticket_id")).select(
        *_INVOICE_COLUMNS, "created_at", "batch"
    )
    delay = seconds_between(F.col("created_at"), F.col("raised_at"))
    return (
        HotKeys.of(ticket_rows, ["order_id"])
        .join(unique_tickets, invoices)
        .filter(F.greatest("ticket_batch", "batch") == batch_id)
        .filter(delay.between(0, max_delay.total_seconds()))
        .select(
            "ticket_id", *_INVOICE_COLUMNS, "rejected", delay.alias("delay_seconds")
        )
    )


@job
def stream_ticket_invoice_match(
    spark: SparkSession,
    source: Source,
    within_hours: int = 72,
    every_seconds: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Join invoices to tickets raised up to ``within_hours`` later, regardless of arrival order.

    Without a watermark, a stream-stream join would keep every invoice in executor state
    indefinitely. Events from both streams are stored in a table instead.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    event_log = StoredTable(spark, folder, "ticket_invoice_arrivals", sort_by="day")
    matches = StoredTable(spark, folder, "ticket_invoice_matches")
    invoices = payins(tables.stream("invoice")).select(*_INVOICE_COLUMNS, "created_at")
    events = (
        tickets(tables.stream("ticket"))
        .select(
            "ticket_id",
            "order_id",
            F.col("is_rejected").alias("rejected"),
            "created_at",
        )
        .unionByName(invoices, allowMissingColumns=True)
        .filter(all_not_null("order_id", "created_at"))
        .withColumn("day", F.unix_date(truncate_to_day("created_at")))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        metadata = batch_metadata(batch_id)
        if not includes_batch(event_log, batch_id):
            event_log.append(batch.withColumn("batch", F.lit(batch_id)), marks=metadata)
        if not includes_batch(matches, batch_id):
            new_matches = _find_new_matches(
                event_log.read(), batch_id, timedelta(hours=within_hours)
            )
            matches.append(new_matches, marks=metadata)

    return run_stream(events, process_batch, matches, every_seconds)
