"""Validation of orders before they are reported."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null, null_as_false
from payops.jobs import job
from payops.records.orders import read_orders, with_names, with_status_name
from payops.sources.scratch import resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, open_tables

ACCEPTED_TABLE = "accepted_orders"
QUARANTINE = "order_quarantine"

_INPUT_TABLES = (
    "invoice",
    "withdraw",
    "client",
    "currency_list",
    "invoice_status_list",
    "withdraw_status_list",
)
_ORDER_COLUMNS = [
    "order_type",
    "order_id",
    "payer_id",
    "client_id",
    "currency_id",
    "status_id",
    "is_issued",
    "amount",
    "created_at",
]


@job
def order_quarantine(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine orders that reports would silently drop or miscount, listing their failed checks.

    Valid orders go to the accepted_orders table. Quarantined payouts keep their raw JSON. The job
    fails before writing anything if an input table does not match its declared schema.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    tables.check(*_INPUT_TABLES)
    checks = {
        "no_payer": F.col("payer_id") != "",
        "bad_client": all_not_null("client_name"),
        "bad_currency": all_not_null("currency"),
        "bad_status": F.col("is_status_listed"),
        "bad_amount": F.col("amount") > 0,
        "no_time": all_not_null("created_at"),
    }
    failed_checks = F.concat_ws(
        ",",
        *(F.when(~null_as_false(is_valid), name) for name, is_valid in checks.items())
    )
    enriched = with_status_name(
        with_names(read_orders(tables), tables, "left"), tables, "left"
    )
    checked = enriched.select(*_ORDER_COLUMNS, "extra", failed_checks.alias("problems"))

    accepted_table, quarantine_table = (
        StoredTable(spark, folder, name) for name in (ACCEPTED_TABLE, QUARANTINE)
    )
    accepted_table.replace_sifted(
        checked, F.col("problems") == "", quarantine_table, ["extra", "problems"]
    )
    return quarantine_table.read().select("order_type", "order_id", "problems")
