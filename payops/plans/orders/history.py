"""Order history reports by payer and client, for support staff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.defaults import HISTORY_CLIENT, HISTORY_PAYER
from payops.functions.documents import may_contain
from payops.functions.timestamps import epoch_micros
from payops.jobs import job
from payops.operators.ordered import OrderedGroups, with_global_row_number
from payops.operators.skew import summary_join
from payops.records.causes import with_failure_cause
from payops.records.orders import (
    payins,
    payouts,
    union_orders,
    with_names,
    with_status_name,
)
from payops.sources.scratch import materialize
from payops.sources.tables import Source, Tables, open_tables

# Localized column headers used by support staff.
RUSSIAN_HEADERS = {
    "payer_id": "Пользователь",
    "order_id": "Номер ордера",
    "client_name": "Клиент",
    "currency": "Валюта",
    "status": "Статус",
    "amount": "Сумма",
    "details_issued": "Выданы реквизиты",
    "created_at": "Дата создания",
    "order_type": "Тип ордера",
}

_PAYER_CLIENT_KEYS = ["payer_id", "client_name"]
_NEWEST_FIRST = ["_age", "order_id", "order_type"]


def _entries(tables: Tables, withdraw: DataFrame) -> DataFrame:
    """Build report rows for all invoices and the given withdrawals, with an ``_age`` sort key."""
    orders = union_orders(
        with_failure_cause(payins(tables.read("invoice")), tables), payouts(withdraw)
    )
    return (
        with_status_name(with_names(orders, tables), tables)
        .withColumnRenamed("is_issued", "details_issued")
        .select(
            *RUSSIAN_HEADERS,
            "failed_cause",
            (-epoch_micros("created_at")).alias("_age")
        )
    )


@job
def payer_order_history(
    spark: SparkSession,
    source: Source,
    payer_id: str = HISTORY_PAYER,
    client_name: str = HISTORY_CLIENT,
    russian_headings: bool = False,
) -> DataFrame:
    """List payins and payouts for a payer and client, newest first, with status and failure cause.

    ``payer_id`` and ``client_name`` must match exactly. Null timestamps sort first, and ties are
    broken by order id. Orders whose currency or status has no lookup entry are excluded.
    """
    tables = open_tables(spark, source)
    entries = _entries(
        tables, tables.read("withdraw").filter(may_contain(F.col("extra"), payer_id))
    )
    matched = entries.filter(
        (F.col("payer_id") == payer_id) & (F.col("client_name") == client_name)
    )
    history = with_global_row_number(
        materialize(matched), _NEWEST_FIRST, "position"
    ).drop("_age")
    return history.withColumnsRenamed(RUSSIAN_HEADERS) if russian_headings else history


@job
def requested_order_histories(spark: SparkSession, source: Source) -> DataFrame:
    """List the order history for every payer-client pair in the report requests.

    Requests are processed in one batch to avoid scanning the orders once per request. Pairs that
    are requested more than once are deduplicated.
    """
    tables = open_tables(spark, source)
    requested_keys = (
        tables.read("report_request").select(*_PAYER_CLIENT_KEYS).distinct()
    )
    entries = _entries(tables, tables.read("withdraw"))
    matched = summary_join(entries, requested_keys, _PAYER_CLIENT_KEYS, "left_semi")
    histories = OrderedGroups.of(
        materialize(matched), _PAYER_CLIENT_KEYS, _NEWEST_FIRST
    )
    numbered = histories.running_sum(position=F.lit(1)).rows
    return numbered.select(*RUSSIAN_HEADERS, "failed_cause", "position")
