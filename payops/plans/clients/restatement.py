"""Stored daily payin metrics and their restatement after late-arriving invoice changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null, sum_money
from payops.functions.timestamps import truncate_to_day
from payops.jobs import job
from payops.records.changes import (
    get_latest_changes,
    filter_valid_changes,
    apply_changes,
)
from payops.records.orders import payins, successes
from payops.sources.daily import DailyTable
from payops.sources.scratch import materialize, resolve_output_folder
from payops.sources.tables import Source, open_tables

DAILY_PAYINS_TABLE = "client_daily_payins"

_FIELDS = ["client_id", "currency_id", "status_id", "amount", "created_at"]
_GROUP_KEYS = ["created_day", "client_id", "currency_id"]
_METRIC_COLUMNS = ["orders", "successes", "amount"]


def aggregate_daily_payins(invoices: DataFrame) -> DataFrame:
    """Aggregate order count, success count and paid amount per day, client and currency."""
    rows = (
        payins(invoices)
        .withColumn("created_day", truncate_to_day("created_at"))
        .filter(all_not_null(*_GROUP_KEYS))
    )
    return rows.groupBy(*_GROUP_KEYS).agg(
        F.count("*").alias("orders"),
        successes(),
        sum_money("amount", where=F.col("is_success")).alias("amount"),
    )


def _join_old_and_new_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join old and new metrics on the group keys, filling missing metrics with zero."""
    old = old.withColumnsRenamed(
        {metric: f"old_{metric}" for metric in _METRIC_COLUMNS}
    )
    new = new.withColumnsRenamed(
        {metric: f"new_{metric}" for metric in _METRIC_COLUMNS}
    )
    columns = [
        f"{side}_{metric}" for metric in _METRIC_COLUMNS for side in ("old", "new")
    ]
    return (
        old.join(new, _GROUP_KEYS, "full")
        .fillna(0, columns)
        .select(*_GROUP_KEYS, *columns)
    )


def _find_affected_days(invoices: DataFrame, change_log: DataFrame) -> list[date]:
    """Return every creation date that a changed invoice has had since the snapshot."""
    changes = filter_valid_changes(change_log)
    changed_invoices = invoices.join(
        changes.selectExpr("invoice_id AS id").distinct(), "id", "left_semi"
    )
    timestamps = (
        changed_invoices.select("created_at")
        .union(changes.select("created_at"))
        .dropna()
    )
    return sorted(
        day
        for (day,) in timestamps.select(truncate_to_day("created_at"))
        .distinct()
        .collect()
    )


@job
def client_daily_restatement(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Restate the stored daily payin metrics from the change log and return the rows that changed.

    If the table does not exist, it is initialized from the invoice snapshot. Only days affected by
    the log are recomputed, and only those with changed metrics are overwritten. Metrics are
    recomputed from the invoices rather than adjusted by deltas, so reruns are idempotent.
    """
    tables = open_tables(spark, source)
    table = DailyTable(
        spark, resolve_output_folder(spark, output), DAILY_PAYINS_TABLE, "created_day"
    )
    invoices = tables.read("invoice")
    snapshot_metrics = aggregate_daily_payins(invoices)
    if not table.exists():
        table.replace_days(snapshot_metrics)

    change_log = tables.read("invoice_change")
    affected_days = _find_affected_days(invoices, change_log)
    is_affected = F.col("created_day").isin(affected_days)
    invoices_in_range = tables.read(
        "invoice", min(affected_days, default=None), max(affected_days, default=None)
    )
    current_invoices = apply_changes(
        invoices_in_range, get_latest_changes(change_log, *_FIELDS)
    )
    recomputed = materialize(
        aggregate_daily_payins(
            current_invoices.filter(truncate_to_day("created_at").isin(affected_days))
        )
    )
    old_metrics, new_metrics = (
        F.struct(
            *(F.col(f"{side}_{metric}").alias(metric) for metric in _METRIC_COLUMNS)
        )
        for side in ("old", "new")
    )
    comparison = _join_old_and_new_metrics(
        table.read(snapshot_metrics.schema).filter(is_affected), recomputed
    )
    changed_rows = materialize(comparison.filter(old_metrics != new_metrics))
    changed_days = [
        day for (day,) in changed_rows.select("created_day").distinct().collect()
    ]
    table.replace_days(
        recomputed.join(changed_rows, "created_day", "left_semi"), changed_days
    )
    return changed_rows
