"""Breakdown of month-over-month changes in client turnover."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.functions.measures import null_as_false, sum_money
from payops.functions.timestamps import truncate_to_month
from payops.jobs import job
from payops.records.orders import read_payins
from payops.sources.scratch import materialize
from payops.sources.tables import Source, Tables, open_tables

_ACCOUNT_KEYS = ["client_id", "currency_id"]


def _monthly_turnover_breakdown(tables: Tables) -> DataFrame:
    """Aggregate each account's monthly ``amount``, broken down by payer retention status."""
    month = F.col("month")
    # Each payer has one row per account and month, regardless of their number of payins.
    payer_window = Window.partitionBy(*_ACCOUNT_KEYS, "payer_id").orderBy(month)
    return (
        read_payins(tables, *_ACCOUNT_KEYS, "created_at")
        .filter("is_success")
        .groupBy(
            *_ACCOUNT_KEYS, "payer_id", truncate_to_month("created_at").alias("month")
        )
        .agg(sum_money("amount").alias("amount"))
        .withColumn(
            "continues", F.lag(month).over(payer_window) == F.add_months(month, -1)
        )
        .withColumn(
            "stays",
            null_as_false(F.lead(month).over(payer_window) == F.add_months(month, 1)),
        )
        .groupBy(*_ACCOUNT_KEYS, month)
        .agg(
            sum_money("amount").alias("amount"),
            sum_money("amount", where=F.col("continues").isNull()).alias("new"),
            sum_money("amount", where=~F.col("continues")).alias("returned"),
            sum_money("amount", where=F.col("continues")).alias("continued"),
            sum_money("amount", where=F.col("stays")).alias("staying"),
            sum_money("amount", where=~F.col("stays")).alias("leaving"),
        )
    )


@job
def client_turnover_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each client's monthly payin change to new, returning, retained and churned payers.

    For each currency, there is a row for every month from the client's first month to the latest
    month across all clients. Each row satisfies
    amount = previous_amount + new_amount + returned_amount + continuing_change - lost_amount.
    Payins without a payer are treated as belonging to a single payer.
    """
    breakdown = materialize(_monthly_turnover_breakdown(open_tables(spark, source)))
    month = F.col("month")
    latest_month = F.lit(breakdown.agg(F.max(month)).first()[0]).cast("date")
    month_spine = (
        breakdown.groupBy(*_ACCOUNT_KEYS)
        .agg(F.months_between(latest_month, F.min(month)).cast("int").alias("age"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "age")))
        .select(
            *_ACCOUNT_KEYS, F.add_months(latest_month, -F.col("age")).alias("month")
        )
    )
    # Emit each row twice: once for its own month and once as the next month's prior period.
    is_prior_month = F.col("is_past")
    exploded = breakdown.withColumn("is_past", F.explode(F.lit([False, True])))
    continuing_change = F.when(is_prior_month, -F.col("staying")).otherwise(
        F.col("continued")
    )
    return (
        exploded.withColumn("month", F.add_months(month, is_prior_month.cast("int")))
        .filter(month <= latest_month)
        .unionByName(month_spine, allowMissingColumns=True)
        .groupBy(*_ACCOUNT_KEYS, month)
        .agg(
            sum_money("amount", where=is_prior_month).alias("previous_amount"),
            sum_money("new", where=~is_prior_month).alias("new_amount"),
            sum_money("returned", where=~is_prior_month).alias("returned_amount"),
            sum_money(continuing_change).alias("continuing_change"),
            sum_money("leaving", where=is_prior_month).alias("lost_amount"),
            sum_money("amount", where=~is_prior_month).alias("amount"),
        )
    )
