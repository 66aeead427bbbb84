"""Client conversion rates for issued and paid orders, and their changes over time."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null, payment_conversion, safe_divide
from payops.functions.timestamps import truncate_to_day, truncate_to_month
from payops.jobs import job
from payops.records.appeals import with_appeal_flag
from payops.records.orders import (
    read_orders,
    read_payins,
    amount_success,
    issued,
    successes,
)
from payops.sources.tables import Source, Tables, open_tables

DAYS_PER_WEEK = 7

# Lower bound of each power-of-ten band, looked up by the digit count of the amount in cents.
_BAND_LOWER_BOUNDS = [Decimal(10) ** power for power in range(-2, 16)]


def aggregate_by_client_day(tables: Tables, *metrics: Column) -> DataFrame:
    """Aggregate the ``invoices`` count and any extra metrics per client and ``created_day``.

    Each client has at most one row per calendar day, so window partitions over the result stay small.
    """
    payins = read_payins(tables, "client_id", "created_at")
    grouped = payins.groupBy(
        "client_id", truncate_to_day("created_at").alias("created_day")
    )
    return grouped.agg(F.count("*").alias("invoices"), *metrics)


@job
def client_conversion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the funnel of created, issued and paid orders per order type, client and month.

    ``level`` distinguishes monthly rows from the client and order type subtotals. Distinct payers
    are counted separately at each level.
    """
    orders = read_orders(open_tables(spark, source)).filter(all_not_null("created_at"))
    keys = ["order_type", "client_id", "month"]
    payer_counts = (
        orders.withColumn("month", truncate_to_month("created_at"))
        .groupBy(*keys, "payer_id")
        .agg(F.count("*").alias("orders"), issued(), successes())
    )
    level = F.get(F.lit(["month", "client", "type"]), F.bit_count(F.grouping_id()))
    count_columns = ["orders", "issued", "successes"]
    funnel = payer_counts.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("level"),
        *(F.sum(column).alias(column) for column in count_columns),
        F.count_distinct("payer_id").alias("payers"),
    )
    return funnel.select(
        "level",
        *keys,
        *count_columns,
        "payers",
        safe_divide("issued", "orders").alias("conversion_issued"),
        payment_conversion("successes", "issued").alias("conversion_payment"),
    )


@job
def client_rolling_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each client's rolling 7-day payin success rate alongside the previous week's rate.

    Date gaps are filled, so every day from a client's first invoice to its last has a row.
    """
    client_window = Window.partitionBy("client_id").orderBy("created_day")
    day = F.col("created_day")
    fill_until = F.coalesce(F.date_sub(F.lead(day).over(client_window), 1), day)
    count_columns = ["invoices", "successes"]
    gap_filled = (
        aggregate_by_client_day(open_tables(spark, source), successes())
        .withColumn("until", fill_until)
        .withColumn("filled_day", F.explode(F.sequence(day, "until")))
        .select(
            "client_id",
            F.col("filled_day").alias("created_day"),
            *(
                F.when(F.col("filled_day") == day, F.col(c)).otherwise(0).alias(c)
                for c in count_columns
            ),
        )
    )
    rolling_window = client_window.rowsBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    return (
        gap_filled.withColumns(
            {f"{c}_7d": F.sum(c).over(rolling_window) for c in count_columns}
        )
        .withColumn("success_rate_7d", safe_divide("successes_7d", "invoices_7d"))
        .withColumn(
            "previous_rate_7d",
            F.lag("success_rate_7d", DAYS_PER_WEEK).over(client_window),
        )
    )


@job
def issuing_outage_days(
    spark: SparkSession,
    source: Source,
    baseline_days: int = 28,
    min_invoices: int = 5,
    min_baseline_invoices: int = 20,
    min_z_score: float = 3.09,
) -> DataFrame:
    """Detect days when an unusually high share of a client's invoices got no banking details.

    Each day's unissued rate is z-tested against a baseline of the preceding days. The default
    threshold corresponds to a one-sided significance level of 0.1%.
    """
    unissued = F.count_if(~F.col("is_issued")).alias("unissued")
    baseline_window = (
        Window.partitionBy("client_id")
        .orderBy(F.unix_date("created_day"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_rate = F.col("baseline_rate")
    standard_error = F.sqrt(baseline_rate * (1 - baseline_rate) / F.col("invoices"))
    return (
        aggregate_by_client_day(open_tables(spark, source), unissued)
        .withColumns(
            {
                "baseline_invoices": F.sum("invoices").over(baseline_window),
                "baseline_rate": F.sum("unissued").over(baseline_window)
                / F.sum("invoices").over(baseline_window),
            }
        )
        .withColumn(
            "z_score",
            safe_divide(
                safe_divide("unissued", "invoices") - baseline_rate, standard_error
            ),
        )
        .filter(
            (F.col("invoices") >= min_invoices)
            & (F.col("baseline_invoices") >= min_baseline_invoices)
            & (F.col("z_score") > min_z_score)
        )
    )


@job
def amount_band_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate issued, successful and appealed orders by power-of-ten amount band."""
    tables = open_tables(spark, source)
    orders = read_orders(tables, payers=False).filter(
        all_not_null("currency_id") & (F.col("amount") > 0)
    )
    # Counting digits is exact, whereas a logarithm would misclassify amounts just below a power of ten.
    num_digits = F.length((F.col("amount") * 100).cast("bigint").cast("string"))
    band_floor = F.element_at(
        F.lit(_BAND_LOWER_BOUNDS).cast("array<decimal(18,2)>"), num_digits
    )
    return (
        with_appeal_flag(orders, tables.read("appeal"))
        .groupBy("order_type", "currency_id", band_floor.alias("band_floor"))
        .agg(
            F.count("*").alias("orders"),
            issued(),
            successes(),
            F.count_if("is_appealed").alias("appealed"),
            amount_success(),
        )
        .withColumn("success_rate", safe_divide("successes", "orders"))
    )
