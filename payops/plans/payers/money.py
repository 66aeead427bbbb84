"""Payin and payout cash flow reports. An account is keyed by payer, client and currency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import MONEY_TYPE, all_not_null, sum_money
from payops.functions.timestamps import seconds_between
from payops.jobs import job
from payops.operators.ordered import OrderedGroups
from payops.records.orders import read_orders, is_payin
from payops.sources.scratch import materialize
from payops.sources.tables import Source, open_tables

ACCOUNT_KEYS = ["payer_id", "client_id", "currency_id"]

_BOOKING_SORT_KEYS = ["created_at", "is_payout", "order_id"]


def _group_orders_by_account(orders: DataFrame) -> OrderedGroups:
    """Group orders by account in booking order, dropping rows with a null key or ``created_at``."""
    valid_orders = orders.filter(all_not_null(*ACCOUNT_KEYS, "created_at")).withColumn(
        "is_payout", ~is_payin()
    )
    projected = valid_orders.select(
        *ACCOUNT_KEYS, *_BOOKING_SORT_KEYS, "order_type", "amount"
    )
    # Materialize payouts so their JSON documents are read only once; payins are cheap to rescan.
    entries = projected.filter(is_payin()).unionByName(
        materialize(projected.filter(~is_payin()))
    )
    return OrderedGroups.of(entries, ACCOUNT_KEYS, _BOOKING_SORT_KEYS)


@job
def payer_net_flow(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's net flow: successful payins minus successful payouts."""
    flow_type = (
        F.when(F.col("payouts") == 0, "payin_only")
        .when(F.col("payins") == 0, "payout_only")
        .otherwise("both")
    )
    return (
        read_orders(open_tables(spark, source))
        .filter(F.col("is_success") & all_not_null(*ACCOUNT_KEYS))
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.count_if(is_payin()).alias("payins"),
            F.count_if(~is_payin()).alias("payouts"),
            sum_money("amount", where=is_payin()).alias("paid_in"),
            sum_money("amount", where=~is_payin()).alias("paid_out"),
        )
        .withColumn(
            "net_amount", (F.col("paid_in") - F.col("paid_out")).cast(MONEY_TYPE)
        )
        .withColumn("flow", flow_type)
    )


@job
def payer_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's running balance after every successful order."""
    orders = read_orders(open_tables(spark, source)).filter(
        F.col("is_success") & all_not_null("amount")
    )
    signed_amount = F.when(is_payin(), F.col("amount")).otherwise(-F.col("amount"))
    balances = _group_orders_by_account(orders).running_sum(
        position=F.lit(1), balance=signed_amount
    )
    return balances.rows.select(
        "order_type",
        "order_id",
        *ACCOUNT_KEYS,
        "created_at",
        "position",
        signed_amount.alias("signed_amount"),
        F.col("balance").cast(MONEY_TYPE),
    )


@job
def payout_last_payin(spark: SparkSession, source: Source) -> DataFrame:
    """Match each payout to its account's latest successful payin at or before the payout time.

    A short gap indicates funds withdrawn right after being deposited. The as-of join runs as a
    single ordered pass over both order types, which avoids a many-to-many join.
    """
    orders = read_orders(open_tables(spark, source)).filter(
        ~is_payin() | F.col("is_success")
    )
    payin = F.when(is_payin(), F.struct("order_id", "amount", "created_at"))
    matched = (
        _group_orders_by_account(orders).previous(payin=payin).rows.filter(~is_payin())
    )
    return matched.select(
        F.col("order_id").alias("payout_id"),
        "payer_id",
        F.col("amount").alias("payout_amount"),
        F.col("payin.order_id").alias("payin_id"),
        F.col("payin.amount").alias("payin_amount"),
        seconds_between(F.col("payin.created_at"), F.col("created_at")).alias(
            "gap_seconds"
        ),
    )
