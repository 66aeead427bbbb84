"""Build current invoices, status history and an audit trail from the invoice change log (CDC)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import null_as_false
from payops.jobs import job
from payops.operators.ordered import OrderedGroups
from payops.records.changes import get_latest_changes, is_delete, filter_valid_changes
from payops.records.orders import PAYIN_SUCCESS
from payops.sources.schemas import INVOICE_FIELDS
from payops.sources.scratch import materialize, resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, open_tables


@job
def invoice_change_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes from the change log into the stored invoices.

    The first run loads a snapshot of the source invoices; later runs write only changed rows. The
    log contains every change since the snapshot and only the latest change per invoice is applied,
    so the merge is idempotent.
    """
    tables = open_tables(spark, source)
    table = StoredTable(
        spark, resolve_output_folder(spark, output), "current_invoices", key=["id"]
    )
    if not table.version:
        null_change_id = F.lit(None).cast("bigint")
        table.replace(
            tables.read("invoice").withColumn("last_change_id", null_change_id)
        )
    changes = materialize(
        get_latest_changes(tables.read("invoice_change"), *INVOICE_FIELDS)
    )
    changes = changes.withColumnsRenamed(
        {"invoice_id": "id", "change_id": "last_change_id"}
    )
    table.merge(changes.filter(~is_delete()), deletes=changes.filter(is_delete()))
    return table.read()


def _assign_versions(change_log: DataFrame) -> DataFrame:
    """Deduplicate changes and add ``state``, ``version`` and a new-version flag (``opens``)."""
    state = F.struct(
        F.when(~is_delete(), F.col("status_id")).alias("status_id"),
        is_delete().alias("deleted"),
    )
    valid_changes = filter_valid_changes(change_log).select(
        "invoice_id", "change_id", "changed_at", state.alias("state")
    )
    is_new_version = ~F.col("state").eqNullSafe(F.col("state_before"))
    return (
        OrderedGroups.of(
            valid_changes.distinct(), ["invoice_id"], ["change_id"], like=valid_changes
        )
        .previous(state_before=F.col("state"))
        .running_sum(version=is_new_version.cast("int"))
        .rows.withColumn("opens", is_new_version)
    )


@job
def invoice_status_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the status history of each changed invoice with validity intervals (SCD Type 2).

    Consecutive changes with the same status form one version. Deletion is treated as a status.
    """
    version = F.col("version")
    version_start = F.when(F.col("opens"), F.col("changed_at"))
    # Also emit each version's start as the previous version's end, avoiding a second window.
    version_rows = F.stack(
        F.lit(2),
        *(version, F.col("state"), version_start, F.lit(None)),
        *(F.when(F.col("opens"), version - 1), F.lit(None), F.lit(None), version_start),
    )
    history = (
        _assign_versions(open_tables(spark, source).read("invoice_change"))
        .select(
            "invoice_id",
            version_rows.alias("version", "state", "valid_from", "valid_to"),
        )
        .filter(version > 0)
        .groupBy("invoice_id", "version")
        .agg(
            F.max("state.status_id").alias("status_id"),
            F.max("state.deleted").alias("deleted"),
            F.max("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.count("state").alias("changes"),
        )
    )
    table = StoredTable(
        spark, resolve_output_folder(spark, output), "invoice_status_history"
    )
    table.replace(history)
    return table.read()


def _with_before_after_images(invoice: DataFrame, change_log: DataFrame) -> DataFrame:
    """Deduplicate changes and add ``before``/``after`` images, null where the invoice is absent."""
    # Failure messages can be very long, and a hash is enough to detect changes.
    digest = {"fail_cause": F.unhex(F.sha2("fail_cause", 256))}
    row_image = F.struct(*INVOICE_FIELDS)
    metadata_cols = ["change_id", "invoice_id", "op", "changed_at"]
    valid_changes = filter_valid_changes(change_log).withColumns(digest)
    changes = valid_changes.select(
        *metadata_cols, F.when(~is_delete(), row_image).alias("after")
    ).distinct()
    # Snapshot rows have a null change_id, so they sort before the invoice's changes.
    snapshot = (
        invoice.withColumns(digest)
        .select(F.col("id").alias("invoice_id"), row_image.alias("after"))
        .join(valid_changes.select("invoice_id").distinct(), "invoice_id", "left_semi")
    )
    states = changes.unionByName(snapshot, allowMissingColumns=True)
    return (
        OrderedGroups.of(states, ["invoice_id"], ["change_id"], like=valid_changes)
        .previous(last=F.struct("after"))
        .rows.filter(F.col("change_id").isNotNull())
        .select(*metadata_cols, F.col("last.after").alias("before"), "after")
    )


@job
def invoice_change_audit(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write an audit trail of invoice changes, flagging changes to paid invoices.

    ``effect`` is 'created', 'deleted', 'still_absent', 'unchanged' or 'altered'. For 'altered'
    rows, ``changed_columns`` lists the columns that differ.
    """
    tables = open_tables(spark, source)
    before = F.col("before")
    after = F.col("after")
    changed_cols = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in INVOICE_FIELDS
    ]
    effect = (
        F.when(
            before.isNull(), F.when(after.isNull(), "still_absent").otherwise("created")
        )
        .when(after.isNull(), "deleted")
        .when(before == after, "unchanged")
        .otherwise("altered")
    )
    was_paid = null_as_false(before["status_id"] == PAYIN_SUCCESS)
    audit_trail = _with_before_after_images(
        tables.read("invoice"), tables.read("invoice_change")
    ).withColumns(
        {
            "effect": effect,
            "changed_columns": F.when(
                effect == "altered", F.concat_ws(",", *changed_cols)
            ),
            "old_status_id": before["status_id"],
            "new_status_id": after["status_id"],
            "old_amount": before["amount"],
            "new_amount": after["amount"],
            "paid_invoice_touched": was_paid & effect.isin("altered", "deleted"),
        }
    )
    table = StoredTable(
        spark, resolve_output_folder(spark, output), "invoice_change_audit"
    )
    table.replace(audit_trail.drop("before", "after"))
    return table.read()
