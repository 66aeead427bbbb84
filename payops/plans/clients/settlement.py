"""Client settlement balances held by the provider: payins minus payouts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.functions.measures import MONEY_TYPE, all_not_null, sum_money
from payops.functions.timestamps import truncate_to_day
from payops.jobs import job
from payops.records.orders import read_orders, is_payin
from payops.sources.tables import Source, open_tables


@job
def client_daily_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each client's inflow, outflow and closing balance per currency and day.

    Only successful orders affect the balance. A negative ``balance`` means that the client's
    cumulative payouts exceed its payins and the provider is advancing the difference.
    """
    account_keys = ["client_id", "currency_id"]
    # Each account has at most one row per calendar day.
    cumulative_window = Window.partitionBy(*account_keys).orderBy("created_day")
    return (
        read_orders(open_tables(spark, source), payers=False)
        .filter(F.col("is_success") & all_not_null(*account_keys, "created_at"))
        .groupBy(*account_keys, truncate_to_day("created_at").alias("created_day"))
        .agg(
            sum_money("amount", where=is_payin()).alias("paid_in"),
            sum_money("amount", where=~is_payin()).alias("paid_out"),
        )
        .withColumn(
            "balance",
            F.sum(F.col("paid_in") - F.col("paid_out"))
            .over(cumulative_window)
            .cast(MONEY_TYPE),
        )
    )
