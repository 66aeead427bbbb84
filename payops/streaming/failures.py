"""Streaming alerts for payers with repeated payment failures."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null, null_as_false
from payops.jobs import job
from payops.operators.ordered import OrderedGroups
from payops.records.orders import payins, succeeded_at
from payops.sources.scratch import resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, open_tables
from payops.streaming.running import run_recompute_stream, run_upsert_stream
from payops.streaming.state import StateTable

_CUSTOMER_KEYS = ["payer_id", "client_id"]

_WINDOW = timedelta(minutes=10)
_STEP = timedelta(minutes=5)

# A span packs consecutive windows into one shuffle row and one state row. With more windows per
# span, an isolated failure would use more memory than storing its two windows as separate rows.
_WINDOWS_PER_SPAN = 4


def _explode_into_spans(failures: DataFrame) -> DataFrame:
    """Return one row per failure and containing span, with the time ``elapsed`` since its start."""
    slide = _WINDOWS_PER_SPAN * _STEP
    duration = slide - _STEP + _WINDOW
    span = F.window(
        "created_at", f"{duration.seconds} seconds", f"{slide.seconds} seconds"
    )
    elapsed = F.col("created_at") - F.col("span_start")
    return failures.withColumn("span_start", span["start"]).withColumn(
        "elapsed", elapsed
    )


def _window_metrics(number: int) -> Column:
    """Aggregate a span's failures into a metrics struct for the window at index ``number``."""
    span_start = F.col("span_start")
    elapsed = F.col("elapsed")
    window_offset = number * _STEP
    in_window = (elapsed >= window_offset) & (elapsed < window_offset + _WINDOW)
    return F.struct(
        (span_start + window_offset).alias("window_start"),
        F.count_if(in_window).alias("failures"),
        F.count_if(in_window & ~F.col("is_issued")).alias("unissued"),
        (span_start + F.min(F.when(in_window, elapsed))).alias("first_at"),
        (span_start + F.max(F.when(in_window, elapsed))).alias("last_at"),
    )


@job
def stream_failure_bursts(
    spark: SparkSession,
    source: Source,
    min_failures: int = 5,
    every_seconds: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Raise an alert when a payer has at least ``min_failures`` failures in a ten-minute window.

    Windows slide every five minutes. Late-arriving failures can create or update an alert.
    """
    invoices = payins(open_tables(spark, source).stream("invoice"))
    bursts = (
        _explode_into_spans(
            invoices.filter(F.col("is_failure") & all_not_null("payer_id"))
        )
        .groupBy("payer_id", "span_start")
        .agg(F.array(*map(_window_metrics, range(_WINDOWS_PER_SPAN))).alias("windows"))
        .select("payer_id", F.inline("windows"))
        .filter(F.col("failures") >= max(min_failures, 1))
    )
    merge_keys = ["payer_id", "window_start"]
    table = StoredTable(
        spark, resolve_output_folder(spark, output), "failure_bursts", merge_keys
    )
    return run_upsert_stream(bursts, table, every_seconds)


def _prune_before_last_success(attempts: DataFrame) -> DataFrame:
    """Keep each customer's latest success and later failures; older rows cannot affect a streak."""
    customer_groups = OrderedGroups.of(
        attempts, _CUSTOMER_KEYS, ["created_at", "order_id"]
    )
    created_at = F.col("created_at")
    cutoff = F.col("last_success_at")
    should_keep = F.when(F.col("is_success"), created_at == cutoff).otherwise(
        ~null_as_false(created_at <= cutoff)
    )
    with_last_success = customer_groups.overall(
        F.max, last_success_at=succeeded_at()
    ).rows
    return with_last_success.filter(should_keep).select(*attempts.columns)


@job
def stream_failure_streaks(
    spark: SparkSession,
    source: Source,
    min_failures: int = 3,
    every_seconds: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain the list of payers with repeated failures at a client since their last success.

    A late-arriving success clears only the failures at or before its event time.
    """
    attempts = (
        payins(open_tables(spark, source).stream("invoice"))
        .filter(
            all_not_null(*_CUSTOMER_KEYS, "created_at")
            & (F.col("is_success") | F.col("is_failure"))
        )
        .select(*_CUSTOMER_KEYS, "created_at", "order_id", "is_success")
    )

    def compute_streaks(recent_attempts: DataFrame) -> DataFrame:
        failed_at = F.when(~F.col("is_success"), F.col("created_at"))
        metrics = recent_attempts.groupBy(*_CUSTOMER_KEYS).agg(
            F.max(succeeded_at()).alias("last_success_at"),
            F.count(failed_at).alias("failures"),
            F.min(failed_at).alias("first_failure_at"),
            F.max(failed_at).alias("last_failure_at"),
        )
        return metrics.filter(F.col("failures") >= min_failures)

    folder = resolve_output_folder(spark, output)
    return run_recompute_stream(
        attempts,
        StateTable(
            spark, folder, "failure_streak_attempts", _CUSTOMER_KEYS, ["order_id"]
        ),
        StoredTable(spark, folder, "failure_streaks", _CUSTOMER_KEYS),
        prune=_prune_before_last_success,
        assess=compute_streaks,
        every_seconds=every_seconds,
    )
