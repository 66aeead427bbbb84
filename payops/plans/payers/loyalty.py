"""Retention and conversion reports for first-time and returning payers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.functions.measures import safe_divide
from payops.functions.timestamps import truncate_to_month
from payops.jobs import job
from payops.operators.ordered import OrderedGroups
from payops.records.orders import read_payins, issued, succeeded_at, successes
from payops.sources.tables import Source, open_tables

_CUSTOMER_KEYS = ["payer_id", "client_id"]


@job
def payer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute retention for each client's monthly cohorts of first-time payers.

    Each cohort has one row per month, up to the latest month with a successful payin at any client.
    """
    successful_payins = read_payins(
        open_tables(spark, source), *_CUSTOMER_KEYS, "created_at"
    ).filter("is_success")
    activity = successful_payins.select(
        *_CUSTOMER_KEYS, truncate_to_month("created_at").alias("month")
    )
    cohort_keys = ["client_id", "cohort_month"]
    # Each window partition and each map holds at most one entry per calendar month.
    payers_by_month = F.map_from_entries(F.collect_list(F.struct("month", "count")))
    cohorts = (
        activity.distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*_CUSTOMER_KEYS))
        )
        .groupBy(*cohort_keys, "month")
        .count()
        .groupBy(*cohort_keys)
        .agg(payers_by_month.alias("payers"))
        .withColumn("last_month", activity.agg(F.max("month")).scalar())
    )
    cohort_age_months = F.months_between("last_month", "cohort_month").cast("int")
    active_payers = F.try_element_at(
        "payers", F.add_months("cohort_month", "months_since")
    )
    return (
        cohorts.withColumn(
            "months_since", F.explode(F.sequence(F.lit(0), cohort_age_months))
        )
        .select(
            *cohort_keys,
            "months_since",
            F.try_element_at("payers", "cohort_month").alias("cohort_size"),
            F.coalesce(active_payers, F.lit(0)).alias("active_payers"),
        )
        .withColumn("retention", safe_divide("active_payers", "cohort_size"))
    )


@job
def first_time_payer_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compare conversion rates of first-time and returning payers per client and month.

    Payins created at or before a payer's first success with the client count as first-time traffic.
    """
    payins = read_payins(
        open_tables(spark, source), *_CUSTOMER_KEYS, "created_at"
    ).select(*_CUSTOMER_KEYS, "created_at", "order_id", "is_success", "is_issued")
    customer_groups = OrderedGroups.of(
        payins, _CUSTOMER_KEYS, ["created_at", "order_id"]
    ).overall(F.min, first_paid_at=succeeded_at())
    is_returning = F.col("first_paid_at") < F.col("created_at")
    traffic_type = (
        F.when(is_returning, "returning").otherwise("first_time").alias("traffic")
    )
    return (
        customer_groups.rows.groupBy(
            "client_id", truncate_to_month("created_at").alias("month"), traffic_type
        )
        .agg(
            F.count("*").alias("invoices"),
            issued(),
            successes(),
            F.count_distinct("payer_id").alias("payers"),
        )
        .withColumn("success_rate", safe_divide("successes", "invoices"))
    )
