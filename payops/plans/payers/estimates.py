"""Approximate metrics that shuffle bounded-size sketches instead of raw payer ids."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null
from payops.functions.timestamps import (
    get_next_day,
    truncate_to_day,
    start_of_day,
    truncate_to_month,
)
from payops.jobs import job
from payops.records.orders import read_orders, read_payins
from payops.sources.scratch import resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, open_tables

# 2^14 registers: at most 16 KB per HyperLogLog (HLL) sketch, with a standard error of 0.8%.
PAYER_SKETCH_BITS = 14

# Keeps the KLL sketch's rank error below 0.1%.
AMOUNT_SKETCH_SIZE = 4096

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ROLLING_DAYS = (7, 30)


def _payer_sketch() -> Column:
    # Hash first because the sketch ignores empty strings, which are valid payer ids.
    return F.hll_sketch_agg(F.xxhash64("payer_id"), PAYER_SKETCH_BITS).alias(
        "payer_sketch"
    )


@job
def approx_monthly_payers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct payers per client and month; null keys mark subtotals and grand totals."""
    orders = read_orders(open_tables(spark, source))
    return (
        orders.filter(all_not_null("payer_id", "client_id", "created_at"))
        .groupBy("client_id", truncate_to_month("created_at").alias("month"))
        .agg(F.count("*").alias("orders"), _payer_sketch())
        .cube("client_id", "month")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("payer_sketch")).alias(
                "payers_estimate"
            ),
        )
    )


@job
def approx_rolling_payers(
    spark: SparkSession,
    source: Source,
    since: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate rolling 7-day and 30-day distinct payers per currency and day.

    Both windows are computed from one stored HLL sketch per currency and day. If ``since`` is set,
    only sketches from that date onward are recomputed and earlier ones are reused. Any gap between
    the last stored day and ``since`` is backfilled.
    """
    keys = ["currency_id", "created_day"]
    table = StoredTable(
        spark, resolve_output_folder(spark, output), "daily_payer_sketches", keys
    )
    if since:
        last_day = (
            table.read().agg(F.max("created_day")).first()[0] if table.version else None
        )
        since = min(since, get_next_day(last_day)) if last_day else None
    invoices = open_tables(spark, source).read("invoice", since)
    if since:
        invoices = invoices.filter(F.col("created_at") >= start_of_day(since))
    daily_sketches = (
        invoices.filter(all_not_null("payer_id", "currency_id", "created_at"))
        .groupBy("currency_id", truncate_to_day("created_at").alias("created_day"))
        .agg(F.count("*").alias("invoices"), _payer_sketch())
    )
    if since:
        table.merge(daily_sketches)
    else:
        table.replace(daily_sketches)

    window = Window.partitionBy("currency_id").orderBy(F.unix_date("created_day"))
    sketch_union = F.hll_union_agg("payer_sketch")
    rolling_sketches = {
        f"payers_{n}d": sketch_union.over(window.rangeBetween(1 - n, 0))
        for n in ROLLING_DAYS
    }
    return table.read().select(
        *keys,
        "invoices",
        *(
            F.hll_sketch_estimate(sketch).alias(n)
            for n, sketch in rolling_sketches.items()
        ),
    )


@job
def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of successful order amounts, for setting limits.

    The KLL sketch stores integer cents, so every estimate is an amount observed in the data.
    """
    keys = ["order_type", "client_id", "currency_id"]
    cents = (F.col("amount") * 100).cast("bigint")
    amount_sketches = (
        read_orders(open_tables(spark, source), payers=False)
        .filter(
            F.col("is_success") & all_not_null("client_id", "currency_id", "amount")
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("successes"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.kll_sketch_agg_bigint(cents, AMOUNT_SKETCH_SIZE).alias("sketch"),
        )
    )

    def get_quantile(share: float) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast(
            "decimal(18,0)"
        )
        return (quantile_cents / 100).cast("decimal(18,2)")

    return amount_sketches.withColumns(
        {n: get_quantile(p) for n, p in QUANTILES.items()}
    ).drop("sketch")


@job
def approx_heavy_payers(
    spark: SparkSession, source: Source, share: float = 0.02
) -> DataFrame:
    """Find each client's heavy-hitter payers, with estimated invoice counts.

    The result is guaranteed to include every payer with at least ``share`` of the client's invoices
    and none with less than half that, because the frequent-items sketch is sized to keep its error
    below ``share / 10``.
    """
    top_k = int(2 / share) + 1
    frequent_payers = F.call_function(
        "approx_top_k", F.col("payer_id"), F.lit(top_k), F.lit(15 * top_k)
    )
    return (
        read_payins(open_tables(spark, source), "payer_id", "client_id")
        .groupBy("client_id")
        .agg(F.count("*").alias("client_invoices"), frequent_payers.alias("frequent"))
        .select("*", F.inline("frequent").alias("payer_id", "invoices_estimate"))
        .filter(F.col("invoices_estimate") >= 0.75 * share * F.col("client_invoices"))
        .select("client_id", "payer_id", "client_invoices", "invoices_estimate")
    )
