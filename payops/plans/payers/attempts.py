"""Payment attempt analysis: duplicate submissions, retry sessions and velocity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import null_as_false
from payops.functions.timestamps import seconds_between
from payops.jobs import job
from payops.operators.ordered import OrderedGroups
from payops.operators.trailing import trailing_sums
from payops.records.orders import read_payins, successes
from payops.sources.tables import Source, open_tables


def _get_ordered_attempts(
    spark: SparkSession, source: Source, keys: list[str]
) -> OrderedGroups:
    payins = read_payins(open_tables(spark, source), *keys, "created_at")
    sort_cols = ["created_at", "order_id"]
    return OrderedGroups.of(
        payins.select(*keys, *sort_cols, "is_success"), keys, sort_cols
    )


@job
def double_submitted_invoices(
    spark: SparkSession, source: Source, within_seconds: float = 5.0
) -> DataFrame:
    """Find duplicate invoice submissions and flag those paid twice.

    A duplicate is created within ``within_seconds`` of the previous invoice with the same payer,
    client, currency and amount.
    """
    attempts = _get_ordered_attempts(
        spark, source, ["payer_id", "client_id", "currency_id", "amount"]
    )
    pairs = attempts.previous(
        before=F.struct("order_id", "created_at", "is_success")
    ).rows
    return pairs.select(
        "order_id",
        F.col("before.order_id").alias("previous_id"),
        "payer_id",
        "amount",
        seconds_between(F.col("before.created_at"), F.col("created_at")).alias(
            "gap_seconds"
        ),
        null_as_false(F.col("is_success") & F.col("before.is_success")).alias(
            "paid_twice"
        ),
    ).filter(F.col("gap_seconds") <= within_seconds)


@job
def payer_retry_sessions(
    spark: SparkSession, source: Source, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize attempts by payer and client, and count the attempts up to the first success.

    A session ends only after an inactivity gap longer than ``gap_minutes``.
    """
    keys = ["payer_id", "client_id"]
    gap_seconds = seconds_between(F.col("previous_at"), F.col("created_at"))
    is_new_session = ~null_as_false(gap_seconds <= gap_minutes * 60)
    attempts = (
        _get_ordered_attempts(spark, source, keys)
        .previous(previous_at=F.col("created_at"))
        .running_sum(session=is_new_session.cast("int"), turn=F.lit(1))
    )
    first_success = F.min(F.when(F.col("is_success"), F.col("turn")))
    sessions = attempts.rows.groupBy(*keys, "session").agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count("*").alias("attempts"),
        successes(),
        (first_success - F.min("turn") + 1).alias("tries_to_success"),
    )
    return sessions.drop("session")


@job
def payer_attempt_velocity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the payer's rolling attempt and failure counts per invoice, as in spam blocking.

    Each window includes the current invoice and any with the same timestamp. The lower bound is
    exclusive.
    """
    payins = read_payins(open_tables(spark, source), "payer_id", "created_at")
    rolling_counts = trailing_sums(
        payins.select("order_id", "payer_id", "created_at", "is_failure"),
        ["payer_id"],
        "created_at",
        "order_id",
        attempts_10m=(F.lit(1), timedelta(minutes=10)),
        attempts_24h=(F.lit(1), timedelta(hours=24)),
        failures_24h=(
            null_as_false(F.col("is_failure")).cast("int"),
            timedelta(hours=24),
        ),
    )
    return rolling_counts.drop("is_failure")
