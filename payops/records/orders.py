"""Orders: payins (table ``invoice``) and payouts (table ``withdraw``).

The two tables have independent ID sequences, so an order's composite key is ``order_type`` and
``order_id``. An order is *issued* once an engine has provided banking details.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.functions.documents import (
    quote_lossy_numbers,
    nullify_non_objects,
    build_string_schema,
    with_parsed_json,
)
from payops.functions.measures import all_not_null, sum_money
from payops.functions.periods import Period
from payops.operators.skew import MAX_BROADCAST_ROWS
from payops.sources.scratch import materialize_and_count
from payops.sources.tables import Tables

PAYIN = "payin"
PAYOUT = "payout"

# Payin and payout status codes.
PAYIN_PENDING = 1
PAYIN_SUCCESS = 2
PAYIN_CANCELLED = 3
PAYIN_ERROR = 4
PAYIN_DECLINED = 5
PAYIN_FAILURES = (PAYIN_CANCELLED, PAYIN_ERROR, PAYIN_DECLINED)
PAYOUT_NEW = 1
PAYOUT_PROCESSING = 2
PAYOUT_SUCCESS = 4
PAYOUT_HELD = 6
PAYOUT_WAITING = (PAYOUT_NEW, PAYOUT_PROCESSING, PAYOUT_HELD)

# Grouping keys for the payer reports.
PAYER_GROUP_KEYS = ["payer_id", "currency", "client_name", "order_type"]

_PAYER_INFO_FIELDS = ("userID", "wallet")


def payins(invoice_df: DataFrame) -> DataFrame:
    """Convert invoices to orders. ``is_success`` and ``is_failure`` are null for a null status."""
    return invoice_df.withColumnRenamed("id", "order_id").withColumns(
        {
            "order_type": F.lit(PAYIN),
            "is_issued": F.col("engine_id").isNotNull(),
            "is_success": F.col("status_id") == PAYIN_SUCCESS,
            "is_failure": F.col("status_id").isin(*PAYIN_FAILURES),
        }
    )


def _with_payer_info(df: DataFrame) -> DataFrame:
    """Add a ``payer_info`` struct parsed from ``payerInfo`` in a payout's ``extra`` JSON."""
    json_col = quote_lossy_numbers(
        nullify_non_objects(F.col("extra"), "payerInfo"), _PAYER_INFO_FIELDS
    )
    json_schema = f"struct<payerInfo: {build_string_schema(_PAYER_INFO_FIELDS)}>"
    parsed_df = with_parsed_json(df, "payer_info", json_col, json_schema)
    return parsed_df.withColumn("payer_info", F.col("payer_info.payerInfo"))


def payouts(withdraw_df: DataFrame, payers: bool = True) -> DataFrame:
    """Convert withdrawals to orders, extracting ``payer_id`` and ``wallet`` from their JSON.

    JSON parsing is the expensive step; pass ``payers=False`` to skip it.
    """
    df = withdraw_df.withColumnRenamed("id", "order_id").withColumns(
        {
            "order_type": F.lit(PAYOUT),
            "is_issued": F.col("engine_ids").isNotNull(),
            "is_success": F.col("status_id") == PAYOUT_SUCCESS,
        }
    )
    if not payers:
        return df
    payer_cols = {
        "payer_id": F.col("payer_info.userID"),
        "wallet": F.col("payer_info.wallet"),
    }
    return _with_payer_info(df).withColumns(payer_cols).drop("payer_info")


def union_orders(payins_df: DataFrame, payouts_df: DataFrame) -> DataFrame:
    """Union payins and payouts by column name, filling missing columns with nulls."""
    return payins_df.unionByName(payouts_df, allowMissingColumns=True)


def is_payin() -> Column:
    """Return a predicate that matches payins."""
    return F.col("order_type") == PAYIN


def succeeded_at() -> Column:
    """Return ``created_at`` for successful orders and null otherwise."""
    return F.when(F.col("is_success"), F.col("created_at"))


def read_payins(tables: Tables, *required_cols: str) -> DataFrame:
    """Read payins, dropping rows with a null in any of ``required_cols``."""
    df = payins(tables.read("invoice"))
    return df.filter(all_not_null(*required_cols)) if required_cols else df


def read_orders(
    tables: Tables, period: Period | None = None, payers: bool = True
) -> DataFrame:
    """Read all orders, or those created in ``period``. ``payers=False`` omits payer columns."""
    date_range = (period.start, period.end) if period else ()
    invoice_df = tables.read("invoice", *date_range)
    withdraw_df = tables.read("withdraw", *date_range)
    orders_df = union_orders(payins(invoice_df), payouts(withdraw_df, payers))
    if period:
        orders_df = orders_df.filter(period.covers("created_at"))
    return orders_df if payers else orders_df.drop("payer_id")


def join_orders_by_id(tables: Tables, order_refs_df: DataFrame) -> DataFrame:
    """Join payins and payouts to ``order_refs_df``, which must have one row per ``order_id``.

    Raw JSON is never shuffled. If ``order_refs_df`` has few enough rows, it is broadcast and only
    the matching orders are parsed. Otherwise, the payer fields are extracted before the join.
    """
    order_refs_df, row_count = materialize_and_count(order_refs_df)
    if row_count > MAX_BROADCAST_ROWS:
        return read_orders(tables).join(order_refs_df, "order_id")
    payouts_df = payouts(tables.read("withdraw"), payers=False)
    matched_df = union_orders(read_payins(tables), payouts_df).join(
        F.broadcast(order_refs_df), "order_id"
    )
    payer_id = F.coalesce("payer_id", "payer_info.userID")
    return (
        _with_payer_info(matched_df).withColumn("payer_id", payer_id).drop("payer_info")
    )


def client_names(tables: Tables) -> DataFrame:
    """Return the client lookup table with columns ``client_id`` and ``client_name``."""
    return tables.lookup("client").toDF("client_id", "client_name")


def with_names(orders_df: DataFrame, tables: Tables, how: str = "inner") -> DataFrame:
    """Add ``client_name`` and ``currency``. An inner join drops orders with an unmatched ID."""
    currencies_df = tables.lookup("currency_list").toDF("currency_id", "currency")
    return orders_df.join(client_names(tables), "client_id", how).join(
        currencies_df, "currency_id", how
    )


def with_status_name(
    orders_df: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Add ``status`` and ``is_status_listed`` using the status lookup for each order's type."""
    payin_statuses_df = tables.lookup("invoice_status_list").toDF(
        "_payin_id", "_payin_name"
    )
    payout_statuses_df = tables.lookup("withdraw_status_list").toDF(
        "_payout_id", "_payout_name"
    )
    status_id = F.col("status_id")
    joined_df = (
        orders_df.join(
            payin_statuses_df, is_payin() & (status_id == F.col("_payin_id")), "left"
        )
        .join(
            payout_statuses_df, ~is_payin() & (status_id == F.col("_payout_id")), "left"
        )
        .select(
            *orders_df.columns,
            F.coalesce("_payin_name", "_payout_name").alias("status"),
            F.coalesce("_payin_id", "_payout_id").isNotNull().alias("is_status_listed"),
        )
    )
    return joined_df.filter("is_status_listed") if how == "inner" else joined_df


def filter_reportable_orders(orders_df: DataFrame, tables: Tables) -> DataFrame:
    """Add client and currency names, and drop orders with a null in any payer grouping key."""
    return with_names(orders_df, tables).filter(all_not_null(*PAYER_GROUP_KEYS))


def successes() -> Column:
    """Count successful orders, aliased as ``successes``."""
    return F.count_if("is_success").alias("successes")


def issued() -> Column:
    """Count issued orders, aliased as ``issued``."""
    return F.count_if("is_issued").alias("issued")


def amount_success() -> Column:
    """Sum the amounts of successful orders, aliased as ``amount_success``."""
    return sum_money("amount", where=F.col("is_success")).alias("amount_success")


def order_aggregates() -> list[Column]:
    """Return the aggregate expressions for the order metrics in the payer reports."""
    return [
        F.count("order_id").alias("total_orders"),
        F.count_if("is_success").alias("success_orders"),
        amount_success(),
        F.count_if("is_issued").alias("banking_details_issued_count"),
        F.max("created_at").alias("last_order_date"),
        F.min("created_at").alias("first_order_date"),
    ]


def order_rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up partial ``order_aggregates`` results."""
    return [
        F.sum("total_orders").alias("total_orders"),
        F.sum("success_orders").alias("success_orders"),
        sum_money("amount_success").alias("amount_success"),
        F.sum("banking_details_issued_count").alias("banking_details_issued_count"),
        F.max("last_order_date").alias("last_order_date"),
        F.min("first_order_date").alias("first_order_date"),
    ]
