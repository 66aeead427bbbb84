"""Streaming reports over the invoice change log, which may have out-of-order and duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import null_as_false, sum_money
from payops.functions.timestamps import seconds_between
from payops.jobs import job
from payops.operators.ordered import OrderedGroups
from payops.records.changes import (
    INSERT,
    get_latest_changes,
    is_delete,
    filter_valid_changes,
    filter_unapplied_changes,
)
from payops.records.orders import PAYIN_PENDING
from payops.sources.scratch import materialize, resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, open_tables
from payops.streaming.running import (
    BEFORE_FIRST_BATCH,
    batch_metadata,
    includes_batch,
    run_recompute_stream,
    run_stream,
)
from payops.streaming.state import StateTable

_STATUS_GROUP_KEYS = ["client_id", "currency_id", "status_id"]


def _entries(invoices: DataFrame, sign: int) -> DataFrame:
    amount = (F.col("amount") * sign).alias("amount")
    return invoices.select(*_STATUS_GROUP_KEYS, F.lit(sign).alias("invoices"), amount)


def _aggregate_status_totals(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy(*_STATUS_GROUP_KEYS).agg(
        F.sum("invoices").alias("invoices"), sum_money("amount").alias("amount")
    )
    return totals.filter(F.col("invoices") > 0)


@job
def stream_status_totals(
    spark: SparkSession,
    source: Source,
    every_seconds: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain the count and total amount of current invoices per client, currency and status.

    Each batch subtracts its invoices' previous state from the totals and adds their new state. The
    latest change per invoice is stored, including deletes, so a stale change cannot overwrite it.
    The ``invoice`` table is the log's initial snapshot and is read only on the first run.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    totals = StoredTable(spark, folder, "status_totals")
    change_state = StateTable(spark, folder, "status_total_changes", ["invoice_id"])
    if not totals.version:
        snapshot = tables.read("invoice").withColumnRenamed("id", "invoice_id")
        cdc_columns = [
            F.lit(None).cast("bigint").alias("change_id"),
            F.lit(INSERT).alias("op"),
        ]
        change_state.update(
            snapshot.select("invoice_id", *cdc_columns, *_STATUS_GROUP_KEYS, "amount")
        )
        totals.replace(
            _aggregate_status_totals(_entries(snapshot, 1)),
            marks=batch_metadata(BEFORE_FIRST_BATCH),
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            get_latest_changes(batch, *_STATUS_GROUP_KEYS, "amount"), spark
        )
        applied = materialize(change_state.of(incoming))
        changes = filter_unapplied_changes(incoming, applied)
        if not includes_batch(totals, batch_id):
            previous = applied.join(changes, "invoice_id", "left_semi").filter(
                ~is_delete()
            )
            deltas = _entries(previous, -1).unionByName(
                _entries(changes.filter(~is_delete()), 1)
            )
            totals.replace(
                _aggregate_status_totals(totals.read().unionByName(deltas)),
                marks=batch_metadata(batch_id),
            )
        change_state.update(changes)

    change_log = tables.stream("invoice_change")
    change_stream = change_log.select(
        "invoice_id", "change_id", "op", *_STATUS_GROUP_KEYS, "amount"
    )
    return run_stream(change_stream, process_batch, totals, every_seconds)


def _get_pending_intervals(changes: DataFrame) -> DataFrame:
    """Return each opened invoice's first opening and its first subsequent settlement."""
    change_id = F.col("change_id")
    open_change_id = F.when(F.col("opens"), change_id)
    settle_change_id = F.when(
        ~F.col("opens") & (change_id > F.col("opened_by")), change_id
    )
    invoice_groups = OrderedGroups.of(changes, ["invoice_id"], ["change_id"])
    return (
        invoice_groups.overall(F.min, opened_by=open_change_id)
        .rows.filter(F.col("opened_by").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.min_by("client_id", open_change_id).alias("client_id"),
            F.min_by("changed_at", open_change_id).alias("opened_at"),
            F.min_by("changed_at", settle_change_id).alias("settled_at"),
        )
    )


@job
def stream_stuck_invoices(
    spark: SparkSession,
    source: Source,
    limit_minutes: int = 15,
    every_seconds: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report new invoices that were pending longer than ``limit_minutes`` or are still pending.

    An invoice is removed from the report once a change shows that it was settled in time.
    """
    is_pending = F.col("status_id") == PAYIN_PENDING
    is_opening = null_as_false((F.col("op") == INSERT) & is_pending)
    is_settlement = is_delete() | ~is_pending
    changes = (
        filter_valid_changes(open_tables(spark, source).stream("invoice_change"))
        .filter(is_opening | is_settlement)
        .select(
            "invoice_id",
            "change_id",
            "changed_at",
            "client_id",
            is_opening.alias("opens"),
        )
    )
    is_within_limit = (
        seconds_between(F.col("opened_at"), F.col("settled_at")) <= limit_minutes * 60
    )
    folder = resolve_output_folder(spark, output)
    return run_recompute_stream(
        changes,
        StateTable(
            spark, folder, "stuck_invoice_changes", ["invoice_id"], ["change_id"]
        ),
        StoredTable(spark, folder, "stuck_invoices", ["invoice_id"]),
        prune=lambda df: df.distinct(),
        assess=lambda df: _get_pending_intervals(df).filter(
            ~null_as_false(is_within_limit)
        ),
        every_seconds=every_seconds,
    )
