"""Recovery rates for failed payins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import safe_divide
from payops.functions.timestamps import epoch_micros, seconds_between
from payops.jobs import job
from payops.operators.ordered import OrderedGroups
from payops.records.orders import read_payins, succeeded_at
from payops.sources.tables import Source, open_tables


@job
def failure_recovery_rates(
    spark: SparkSession, source: Source, within_minutes: int = 60
) -> DataFrame:
    """Compute the share of failed payins followed by a success within the time limit, per error code.

    The success must have the same payer and client and a strictly later timestamp. It is found by
    scanning each payer's payins in reverse chronological order, which avoids a self-join.
    """
    keys = ["payer_id", "client_id"]
    completed_payins = (
        read_payins(open_tables(spark, source), *keys, "created_at")
        .filter(F.col("is_success") | F.col("is_failure"))
        .select(
            *keys, "order_id", "created_at", "is_success", "is_failure", "error_code"
        )
        .withColumn("age", -epoch_micros("created_at"))
    )
    # Failures sort before successes with the same timestamp, so those do not count as recoveries.
    newest_first = OrderedGroups.of(
        completed_payins, keys, ["age", "is_success", "order_id"]
    )
    with_next_success = newest_first.previous(success_at=succeeded_at())
    seconds_to_success = seconds_between(F.col("created_at"), F.col("success_at"))
    return (
        with_next_success.rows.filter("is_failure")
        .withColumn(
            "wait",
            F.when(seconds_to_success <= within_minutes * 60, seconds_to_success),
        )
        .groupBy("error_code")
        .agg(
            F.count("*").alias("failures"),
            F.count("wait").alias("recovered"),
            safe_divide(F.count("wait"), F.count("*")).alias("recovery_rate"),
            F.avg("wait").alias("mean_wait_seconds"),
        )
    )
