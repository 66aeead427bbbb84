"""Create copies of the order tables with dormant payers' identifiers redacted."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.defaults import ERASURE_CUTOFF
from payops.functions.documents import (
    quote_lossy_numbers,
    build_string_schema,
    with_parsed_json,
    drop_json_key,
)
from payops.functions.measures import all_not_null, null_as_false
from payops.functions.timestamps import start_of_day
from payops.jobs import job
from payops.operators.skew import summary_join
from payops.records.orders import (
    PAYIN,
    PAYOUT,
    read_orders,
    payins,
    payouts,
    union_orders,
)
from payops.sources.scratch import (
    materialize,
    materialize_partitioned,
    resolve_output_folder,
)
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, Tables, open_tables

_ORDER_KEYS = ["order_type", "order_id"]


def _get_inactive_payer_orders(tables: Tables, cutoff: date) -> DataFrame:
    """Return order keys, flagged ``erased``, for payers whose latest order predates ``cutoff``."""
    orders = read_orders(tables).filter(all_not_null("payer_id"))
    is_recent = (F.col("created_at") >= start_of_day(cutoff)).alias("is_recent")
    orders = materialize_partitioned(
        orders.select(*_ORDER_KEYS, "payer_id", is_recent), "is_recent"
    )
    payers = orders.groupBy("payer_id").agg(F.max("is_recent").alias("is_active"))
    inactive_payers = payers.filter(~F.col("is_active")).select("payer_id")
    # Inactive payers have only old or undated orders, so the recent partition can be pruned.
    candidates = orders.filter(~null_as_false(F.col("is_recent")))
    orders_to_redact = summary_join(
        candidates, inactive_payers, ["payer_id"], "left_semi"
    )
    return materialize(
        orders_to_redact.select(*_ORDER_KEYS, F.lit(True).alias("erased"))
    )


@job
def dormant_payer_erasure(
    spark: SparkSession,
    source: Source,
    cutoff: date = ERASURE_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Write copies of both order tables with dormant payers' ids and wallets redacted.

    A payer is dormant if their latest order of either type predates ``cutoff``. ``payer_id`` is
    set to null on their invoices and ``payerInfo`` is removed from their payouts. All orders and
    amounts are preserved, and the copies can be used as a source for other jobs. Returns the copied
    orders with an ``erased`` flag.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    orders_to_redact = _get_inactive_payer_orders(tables, cutoff)
    is_erased = null_as_false(F.col("erased"))

    def write_redacted_copy(
        name: str, order_type: str, column: str, value: Column
    ) -> DataFrame:
        df = tables.read(name)
        target = StoredTable(spark, folder, name)
        ids = orders_to_redact.filter(
            F.col("order_type") == order_type
        ).withColumnRenamed("order_id", "id")
        target.replace(
            df.join(ids, "id", "left").withColumn(column, value).select(*df.columns)
        )
        return target.read()

    extra = F.coalesce(
        drop_json_key(F.when(is_erased, F.col("extra")), "payerInfo"), "extra"
    )
    invoice = write_redacted_copy(
        "invoice", PAYIN, "payer_id", F.when(~is_erased, F.col("payer_id"))
    )
    withdraw = write_redacted_copy("withdraw", PAYOUT, "extra", extra)
    extra_json = quote_lossy_numbers(F.col("extra"), ["method"])
    payout_rows = with_parsed_json(
        payouts(withdraw), "fields", extra_json, build_string_schema(["method"])
    )
    output_cols = [
        "payer_id",
        "wallet",
        "fields.method",
        "amount",
        "created_at",
        is_erased.alias("erased"),
    ]
    return (
        union_orders(payins(invoice), payout_rows)
        .join(orders_to_redact, _ORDER_KEYS, "left")
        .select(*_ORDER_KEYS, *output_cols)
    )
