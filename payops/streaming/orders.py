"""Streaming aggregations over orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.defaults import RUN_DATE
from payops.functions.measures import all_not_null
from payops.functions.timestamps import truncate_to_day
from payops.jobs import job
from payops.plans.marts.active_payers import ATTEMPT_DAYS, SUCCESS_DAYS
from payops.records.orders import (
    amount_success,
    issued,
    payins,
    payouts,
    succeeded_at,
    successes,
    union_orders,
)
from payops.sources.scratch import resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, open_tables
from payops.streaming.running import run_upsert_stream


@job
def stream_client_hourly_conversion(
    spark: SparkSession,
    source: Source,
    every_seconds: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain hourly pay-in and payout metrics per order type, client and currency."""
    tables = open_tables(spark, source)
    payout_stream = payouts(tables.stream("withdraw"), payers=False)
    group_keys = ["order_type", "client_id", "currency_id"]
    hourly_metrics = (
        union_orders(payins(tables.stream("invoice")), payout_stream)
        .groupBy(F.window("created_at", "1 hour"), *group_keys)
        .agg(F.count("*").alias("orders"), issued(), successes(), amount_success())
        .select(F.col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
    merge_keys = ["hour_start", *group_keys]
    table = StoredTable(
        spark,
        resolve_output_folder(spark, output),
        "client_hourly_conversion",
        merge_keys,
    )
    return run_upsert_stream(hourly_metrics, table, every_seconds)


@job
def stream_top_payers(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    every_seconds: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain the last date on which each payer counts as active.

    The stored rows are independent of ``run_date``, which is used only to derive ``is_active``.
    """
    active_until = F.greatest(
        F.date_add(truncate_to_day("last_invoice_at"), ATTEMPT_DAYS),
        F.date_add(truncate_to_day("last_success_at"), SUCCESS_DAYS),
    )
    payers = (
        payins(open_tables(spark, source).stream("invoice"))
        .filter(all_not_null("payer_id", "created_at"))
        .groupBy("payer_id")
        .agg(
            F.max("created_at").alias("last_invoice_at"),
            F.max(succeeded_at()).alias("last_success_at"),
        )
        .withColumn("active_until", active_until)
    )
    table = StoredTable(
        spark, resolve_output_folder(spark, output), "payer_activity", ["payer_id"]
    )
    activity = run_upsert_stream(payers, table, every_seconds)
    return activity.withColumn("is_active", F.col("active_until") >= run_date)
