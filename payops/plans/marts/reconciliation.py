"""Reconcile the order tables with the payer dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.defaults import RUN_DATE
from payops.functions.measures import all_not_null, null_as_false, sum_money
from payops.functions.periods import Period
from payops.jobs import job
from payops.plans.marts.active_payers import active_payers
from payops.records.orders import (
    PAYER_GROUP_KEYS,
    read_orders,
    amount_success,
    successes,
    with_names,
)
from payops.sources.tables import Source, open_tables


@job
def payer_report_reconciliation(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate all orders by dashboard outcome (``fate``): 'reported' or an exclusion reason."""
    tables = open_tables(spark, source)
    in_year = Period.year_to_date(run_date, whole_days=True).covers("created_at")
    exclusion_reason = (
        F.when(~null_as_false(in_year), "outside_period")
        .when(~Period.year_to_date(run_date).tiles_cover("created_at"), "tile_gap")
        .when(~all_not_null("payer_id"), "no_payer")
        .when(~all_not_null("currency", "client_name"), "no_name")
    )
    orders = with_names(read_orders(tables), tables, "left").withColumn(
        "fate", exclusion_reason
    )
    # Only orders that are not yet excluded need to be grouped by the payer group keys.
    conditional_keys = [
        F.when(F.col("fate").isNull(), F.col(key)).alias(key)
        for key in ("payer_id", "currency", "client_name")
    ]
    groups = orders.groupBy("order_type", "currency_id", "fate", *conditional_keys).agg(
        F.count("*").alias("orders"), successes(), amount_success()
    )

    active = active_payers(tables, run_date).withColumn("is_active", F.lit(True))
    # Currency ids with the same name belong to the same payer group.
    group_successes = F.sum("successes").over(Window.partitionBy(*PAYER_GROUP_KEYS))
    group_outcome = (
        F.when(F.col("is_active").isNull(), "inactive_payer")
        .when(group_successes == 0, "no_success")
        .otherwise("reported")
    )
    return (
        groups.join(active, "payer_id", "left")
        .withColumn("fate", F.coalesce("fate", group_outcome))
        .groupBy("order_type", "currency_id", "fate")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("successes").alias("successes"),
            sum_money("amount_success").alias("amount_success"),
        )
    )
