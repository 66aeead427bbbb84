"""Reports on the delay between an order's creation and its first dispute."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.timestamps import truncate_to_month, seconds_between
from payops.jobs import job
from payops.operators.quantiles import compute_distribution, quantile
from payops.operators.skew import salted_lookup_join
from payops.plans.support.appeals import PERCENTILES
from payops.records.orders import read_orders
from payops.records.tickets import tickets
from payops.sources.scratch import materialize
from payops.sources.tables import Source, open_tables


@job
def dispute_delay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact percentiles of the time from an order to its first ticket or appeal.

    These show how long late-arriving disputes affect a month's metrics after month end. Disputes
    that predate an order are excluded because they refer to another order with the same id.
    """
    tables = open_tables(spark, source)
    group_keys = ["order_type", "month"]
    dispute_sources = [tickets(tables.read("ticket")), tables.read("appeal")]
    ticket_events, appeal_events = (
        df.selectExpr("order_id", "created_at AS disputed_at") for df in dispute_sources
    )
    orders = read_orders(tables, payers=False).select(
        "order_id", "order_type", "created_at"
    )
    delay = seconds_between(F.col("created_at"), F.col("disputed_at"))
    delays = materialize(
        salted_lookup_join(
            materialize(ticket_events.union(appeal_events).dropna()),
            orders,
            ["order_id"],
        )
        .filter(delay >= 0)
        .groupBy(
            "order_id", "order_type", truncate_to_month("created_at").alias("month")
        )
        .agg(F.min(delay).alias("seconds"))
    )
    seconds = F.col("seconds")
    return (
        compute_distribution(delays, group_keys, "seconds")
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("disputed"),
            *(
                quantile(seconds, Fraction(p, 100)).alias(f"p{p}_seconds")
                for p in PERCENTILES
            ),
        )
    )
