"""Consistency checks across tickets, appeals and orders."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import all_not_null, null_as_false
from payops.jobs import job
from payops.operators.skew import salted_lookup_join
from payops.records.appeals import get_latest_appeals
from payops.records.orders import read_orders, is_payin
from payops.records.tickets import NO_ID, latest_tickets, tickets
from payops.sources.scratch import materialize
from payops.sources.tables import Source, open_tables


@job
def dispute_order_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Find disputed order ids that match no order, or match both a payin and a payout."""
    tables = open_tables(spark, source)
    order_references = [
        tickets(tables.read("ticket")).select("order_id", "ticket_id").distinct(),
        tables.read("appeal").select("order_id", F.col("id").alias("appeal_id")),
        read_orders(tables, payers=False).select("order_id", "order_type", "client_id"),
    ]
    order_count = F.count("order_type")
    match_summary = (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), order_references
        )
        .filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            F.when(order_count == 0, "unknown")
            .when(order_count > 1, "ambiguous")
            .alias("problem"),
            F.count("ticket_id").alias("tickets"),
            F.count("appeal_id").alias("appeals"),
            F.max(F.when(is_payin(), F.col("client_id"))).alias("payin_client_id"),
            F.max(F.when(~is_payin(), F.col("client_id"))).alias("payout_client_id"),
        )
    )
    return match_summary.filter(
        all_not_null("problem") & (F.col("tickets") + F.col("appeals") > 0)
    )


@job
def ticket_appeal_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the outcomes of each order's latest ticket and latest appeal."""
    tables = open_tables(spark, source)
    ticket_reason = F.col("reason_text")
    appeal_reason = F.col("decline_reason_id").cast("string")
    agreement = (
        F.when(~all_not_null("appeal_id"), "ticket_only")
        .when(~all_not_null("ticket_id"), "appeal_only")
        .when(ticket_reason.isNull() & appeal_reason.isNull(), "both_accepted")
        .when(ticket_reason == appeal_reason, "same_reason")
        .when(ticket_reason != appeal_reason, "reason_differs")
        .otherwise("outcome_differs")
    )
    return (
        latest_tickets(tables.read("ticket"), "reason_text")
        .join(get_latest_appeals(tables.read("appeal")), "order_id", "full")
        .select("order_id", "ticket_id", "appeal_id", agreement.alias("agreement"))
    )


@job
def ticket_order_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each ticket to a payin or a payout using the ticket's client id.

    The dashboard counts a ticket against every order with its order id. Here the client must also
    match, unless the ticket has none. ``resolution`` is the type of the single matching order, or
    else 'ambiguous', 'wrong_client' or 'unknown_order'.
    """
    tables = open_tables(spark, source)
    tickets_with_order_id = tickets(tables.read("ticket")).filter(
        all_not_null("order_id")
    )
    ticket_keys = materialize(
        tickets_with_order_id.select("ticket_id", "order_id", "client_text")
    )
    orders = read_orders(tables, payers=False).select(
        "order_id", "order_type", "client_id"
    )
    ticket_client = F.col("client_text")
    is_match = ~null_as_false(ticket_client != NO_ID) | (
        ticket_client == F.col("client_id").cast("string")
    )
    matched_type = F.when(is_match, F.col("order_type"))
    resolution = (
        F.when(F.count("order_type") == 0, "unknown_order")
        .when(F.min(matched_type) != F.max(matched_type), "ambiguous")
        .otherwise(F.coalesce(F.min(matched_type), F.lit("wrong_client")))
    )
    return (
        salted_lookup_join(ticket_keys, orders, ["order_id"], "left")
        .groupBy("ticket_id", "order_id")
        .agg(resolution.alias("resolution"))
    )
