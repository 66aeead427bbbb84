"""Combine payins and payouts into a unified orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.timestamps import truncate_to_day
from payops.jobs import job
from payops.records.orders import read_orders, with_names
from payops.sources.scratch import resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import DAY_COLUMN, Source, open_tables


@job
def unified_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write payins and payouts to one table partitioned by day, with payer ids, names and flags.

    Orders whose client or currency has no lookup entry are excluded. Orders with a null payer or
    timestamp are kept.
    """
    tables = open_tables(spark, source)
    orders = with_names(read_orders(tables), tables).select(
        "order_type",
        "order_id",
        "payer_id",
        "client_id",
        "client_name",
        "currency",
        "status_id",
        "is_success",
        F.col("is_issued").cast("int").alias("banking_details_issued"),
        "amount",
        "created_at",
        truncate_to_day("created_at").alias(DAY_COLUMN),
    )
    table = StoredTable(spark, resolve_output_folder(spark, output), "unified_orders")
    table.replace(orders, partition_by=DAY_COLUMN)
    return table.read()
