"""Ageing report for open orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.defaults import RUN_DATE
from payops.functions.measures import sum_money
from payops.functions.timestamps import get_next_day, truncate_to_day, start_of_day
from payops.jobs import job
from payops.records.orders import (
    PAYIN_PENDING,
    PAYOUT_WAITING,
    payins,
    payouts,
    union_orders,
)
from payops.sources.tables import Source, open_tables

# Inclusive lower bound of each age band, in days.
AGE_BANDS = (0, 1, 3, 7, 30, 90)


@job
def open_order_ageing(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate open orders by age band to show outstanding amounts per client.

    Open orders are pending payins and payouts that are new, processing or held. ``min_age_days`` is
    the band's lower bound. Age is measured in calendar days as of the run date.
    """
    tables = open_tables(spark, source)
    status = F.col("status_id")
    open_orders = union_orders(
        payins(tables.read("invoice").filter(status == PAYIN_PENDING)),
        payouts(
            tables.read("withdraw").filter(status.isin(*PAYOUT_WAITING)), payers=False
        ),
    )
    age = F.datediff(F.lit(run_date), truncate_to_day("created_at"))
    band = F.greatest(*(F.when(age >= days, days) for days in AGE_BANDS)).alias(
        "min_age_days"
    )
    return (
        open_orders.filter(F.col("created_at") < start_of_day(get_next_day(run_date)))
        .groupBy("order_type", "status_id", "client_id", "currency_id", band)
        .agg(
            F.count("*").alias("orders"),
            sum_money("amount").alias("amount"),
            F.min("created_at").alias("oldest_at"),
        )
    )
