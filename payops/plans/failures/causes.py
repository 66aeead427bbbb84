"""Failure causes per invoice and client, and coverage of the error code lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import share_of_total
from payops.functions.timestamps import truncate_to_month
from payops.jobs import job
from payops.operators.ranking import get_top_n_per_group
from payops.records.causes import (
    NOT_FAILED,
    build_error_code_lookup,
    has_error_code,
    with_failure_cause,
)
from payops.records.orders import read_payins
from payops.sources.tables import Source, open_tables


@job
def invoice_failure_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each invoice's readable failure cause from its error code, message, status and engine."""
    tables = open_tables(spark, source)
    return with_failure_cause(read_payins(tables), tables).select(
        "order_id", "status_id", "error_code", "failed_cause"
    )


@job
def client_top_failure_causes(
    spark: SparkSession, source: Source, top: int = 5
) -> DataFrame:
    """List each client's most frequent failure causes per month, with their share of failures."""
    tables = open_tables(spark, source)
    keys = ["client_id", "month"]
    cause_counts = (
        with_failure_cause(read_payins(tables, "client_id", "created_at"), tables)
        .filter(~F.col("is_success"))
        .groupBy(
            "client_id", truncate_to_month("created_at").alias("month"), "failed_cause"
        )
        .agg(F.count("*").alias("invoices"))
        .filter(F.col("failed_cause") != NOT_FAILED)
        .withColumn("share", share_of_total("invoices", *keys))
    )
    top_causes = get_top_n_per_group(
        cause_counts, keys, [F.desc("invoices"), F.asc("failed_cause")], top
    )
    return top_causes.select(*keys, "position", "failed_cause", "invoices", "share")


@job
def error_code_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report observed error codes, unmapped codes, and unused or duplicate mapping rules."""
    tables = open_tables(spark, source)
    observed_codes = (
        read_payins(tables)
        .filter(has_error_code())
        .groupBy("error_code")
        .agg(
            F.count("*").alias("invoices"),
            F.count_distinct("client_id").alias("clients"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    coverage = (
        F.when(F.col("rules") == 0, "unmapped")
        .when(F.col("invoices") == 0, "unused")
        .otherwise("mapped")
    )
    return (
        build_error_code_lookup(tables.read("error_code_list"))
        .join(observed_codes, "error_code", "full")
        .fillna(0, ["rules", "invoices", "clients"])
        .withColumn("coverage", coverage)
    )
