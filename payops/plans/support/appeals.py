"""Reports on appeal outcomes and resolution times."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null, safe_divide, share_of_total
from payops.functions.timestamps import truncate_to_month, seconds_between
from payops.jobs import job
from payops.operators.quantiles import compute_distribution, quantile
from payops.records.appeals import get_latest_appeals, with_reason
from payops.records.orders import read_orders
from payops.sources.tables import Source, open_tables

PERCENTILES = (50, 90, 99)


@job
def latest_appeal_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's latest appeal with its decline reason and the order's appeal count."""
    tables = open_tables(spark, source)
    latest = get_latest_appeals(tables.read("appeal"), appeals=F.count("*"))
    return with_reason(latest, tables).select(
        "order_id",
        "appeal_id",
        "effective_at",
        "decline_reason_id",
        "reason",
        "appeals",
    )


@job
def decline_reason_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each client's appealed orders by decline reason; null means not declined."""
    tables = open_tables(spark, source)
    group_keys = ["client_id", "order_type", "decline_reason_id"]
    counts = (
        read_orders(tables, payers=False)
        .filter(all_not_null("client_id"))
        .join(get_latest_appeals(tables.read("appeal")), "order_id")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("orders"))
    )
    share = share_of_total("orders", "client_id", "order_type").alias("share")
    return with_reason(counts, tables).select(*group_keys, "reason", "orders", share)


@job
def appeal_resolution_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of the time from filing to last decision, per month and reason.

    An appeal counts as decided if its ``updated_at`` is at or after its ``created_at``.
    """
    group_keys = ["month", "decline_reason_id"]
    seconds = seconds_between(F.col("created_at"), F.col("updated_at"))
    appeals = (
        open_tables(spark, source)
        .read("appeal")
        .filter(all_not_null("created_at"))
        .withColumns(
            {
                "month": truncate_to_month("created_at"),
                "seconds": F.when(seconds >= 0, seconds),
            }
        )
    )
    duration = F.col("seconds")
    decided_count = F.max("group_rows")
    return (
        compute_distribution(appeals, group_keys, "seconds")
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("appeals"),
            decided_count.alias("decided"),
            safe_divide(F.sum(duration * F.col("rows")), decided_count).alias(
                "mean_seconds"
            ),
            *(
                quantile(duration, Fraction(p, 100)).alias(f"p{p}_seconds")
                for p in PERCENTILES
            ),
        )
    )
