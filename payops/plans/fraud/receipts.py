"""Identify payers whose appeals were declined for forged or reused receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.jobs import job
from payops.records.appeals import (
    FORGED_RECEIPT,
    REUSED_RECEIPT,
    get_latest_appeals,
    with_reason,
)
from payops.records.orders import read_payins
from payops.sources.tables import Source, Tables, open_tables


def get_payins_with_appeals(tables: Tables) -> DataFrame:
    """Left join payins that have a payer to their latest appeal's ``appeal_id`` and ``reason``."""
    appeals = get_latest_appeals(tables.read("appeal"))
    return with_reason(
        read_payins(tables, "payer_id").join(appeals, "order_id", "left"), tables
    )


@job
def repeat_receipt_offenders(
    spark: SparkSession, source: Source, min_offences: int = 2
) -> DataFrame:
    """List payers with repeated payin appeals declined for forged or reused receipts."""
    is_forged = F.col("reason") == FORGED_RECEIPT
    is_reused = F.col("reason") == REUSED_RECEIPT
    return (
        get_payins_with_appeals(open_tables(spark, source))
        .groupBy("payer_id")
        .agg(
            F.count_if(is_forged).alias("forged"),
            F.count_if(is_reused).alias("reused"),
            F.count("appeal_id").alias("appealed"),
            F.count("*").alias("invoices"),
            F.count_distinct(F.when(is_forged | is_reused, F.col("client_id"))).alias(
                "clients"
            ),
        )
        .filter(F.col("forged") + F.col("reused") >= min_offences)
    )
