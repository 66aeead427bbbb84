"""The invoice CDC log. Rows may be duplicated or out of order; a higher ``change_id`` is newer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.operators.latest import get_latest_per_key

INSERT = "I"
UPDATE = "U"
DELETE = "D"


def filter_valid_changes(change_log: DataFrame) -> DataFrame:
    """Filter the change log to inserts, updates and deletes."""
    return change_log.filter(F.col("op").isin(INSERT, UPDATE, DELETE))


def is_delete() -> Column:
    """Return whether a change is a delete; inserts and updates contain the full new invoice row."""
    return F.col("op") == DELETE


def get_latest_changes(change_log: DataFrame, *columns: str) -> DataFrame:
    """Return each invoice's latest change: ``change_id``, ``op`` and the given invoice columns."""
    changes = filter_valid_changes(change_log).select(
        "invoice_id", "change_id", "op", *columns
    )
    return get_latest_per_key(changes, ["invoice_id"], [F.col("change_id")])


def apply_changes(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each invoice's latest change as an upsert or delete; columns it lacks become null."""
    changes = changes.withColumnRenamed("invoice_id", "id")
    upserts = changes.filter(~is_delete()).drop("change_id", "op")
    return invoices.join(changes, "id", "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def filter_unapplied_changes(
    changes: DataFrame, applied_changes: DataFrame
) -> DataFrame:
    """Filter the latest changes to those newer than the change already applied to their invoice."""
    applied_ids = applied_changes.select(
        F.col("invoice_id").alias("_invoice_id"), F.col("change_id").alias("_change_id")
    )
    is_stale = (F.col("invoice_id") == F.col("_invoice_id")) & (
        F.col("change_id") <= F.col("_change_id")
    )
    return changes.join(applied_ids, is_stale, "left_anti")
