"""Performance metrics for payment processing engines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payops.functions.measures import safe_divide, share_of_total
from payops.functions.timestamps import truncate_to_week
from payops.jobs import job
from payops.records.appeals import with_appeal_flag
from payops.records.orders import read_payins, amount_success, payouts, successes
from payops.sources.tables import Source, open_tables


@job
def engine_weekly_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compare engines by traffic, success rate and appeals within each week and currency."""
    tables = open_tables(spark, source)
    payins = read_payins(tables, "engine_id", "currency_id", "created_at")
    partition_keys = ["week_start", "currency_id"]
    rank_window = Window.partitionBy(*partition_keys).orderBy(F.desc("success_rate"))
    return (
        with_appeal_flag(payins, tables.read("appeal"))
        .withColumn("week_start", truncate_to_week("created_at"))
        .groupBy(*partition_keys, "engine_id")
        .agg(
            F.count("*").alias("invoices"),
            successes(),
            amount_success(),
            F.count_if("is_appealed").alias("appealed"),
        )
        .withColumn("success_rate", safe_divide("successes", "invoices"))
        .withColumn("traffic_share", share_of_total("invoices", *partition_keys))
        .withColumn("success_rank", F.rank().over(rank_window).cast("bigint"))
    )


@job
def payout_engine_handovers(spark: SparkSession, source: Source) -> DataFrame:
    """Count payout handovers between engines and how many of those payouts eventually succeed.

    The last attempt of a payout has a null ``next_engine_id``.
    """
    payout_rows = payouts(open_tables(spark, source).read("withdraw"), payers=False)
    handovers = F.transform(
        "engines",
        lambda engine, index: F.struct(
            engine.alias("engine_id"),
            F.get("engines", index + 1).alias("next_engine_id"),
        ),
    )
    attempts = (
        payout_rows.select("is_success", F.array_compact("engine_ids").alias("engines"))
        .select("is_success", handovers.alias("handovers"))
        .select("*", F.posexplode("handovers").alias("place", "handover"))
    )
    # Count each payout only at the first occurrence of a handover to avoid shuffling all payout IDs.
    is_first_occurrence = (
        F.array_position("handovers", F.col("handover")) == F.col("place") + 1
    )
    return (
        attempts.groupBy("handover.engine_id", "handover.next_engine_id")
        .agg(
            F.count("*").alias("tries"),
            F.count_if(F.col("place") == 0).alias("first_tries"),
            F.count_if(is_first_occurrence).alias("payouts"),
            F.count_if(is_first_occurrence & F.col("is_success")).alias(
                "successful_payouts"
            ),
        )
        .withColumn("share", share_of_total("tries", "engine_id"))
    )
