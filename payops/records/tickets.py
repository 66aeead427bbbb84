"""Support tickets. The order, client and outcome are derived from the ``ticket_info`` JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.functions.documents import (
    integer_of,
    quote_lossy_numbers,
    build_string_schema,
    with_parsed_json,
)
from payops.operators.latest import order_by_time_then_id, get_latest_per_key

TICKET_CLOSED = 4
NO_AGENT = 0

# Sentinel value that the ticket system writes for a missing ID.
NO_ID = "0"

_TICKET_JSON_FIELDS = ("orderID", "clientID", "appealDeclineReasonID")


def tickets(ticket_df: DataFrame) -> DataFrame:
    """Parse each ticket's JSON into columns, without deduplicating rows.

    ``order_text``, ``client_text`` and ``reason_text`` hold the raw values. ``order_id`` is the
    parsed order ID, or null if missing or invalid. A ticket with any decline reason is rejected.
    """
    json_col = quote_lossy_numbers(F.col("ticket_info"), _TICKET_JSON_FIELDS)
    parsed_df = with_parsed_json(
        ticket_df, "fields", json_col, build_string_schema(_TICKET_JSON_FIELDS)
    )
    order_text = F.col("fields.orderID")
    reason_text = F.col("fields.appealDeclineReasonID")
    return parsed_df.withColumnRenamed("id", "ticket_id").withColumns(
        {
            "order_text": order_text,
            "client_text": F.col("fields.clientID"),
            "reason_text": reason_text,
            "order_id": F.when(order_text != NO_ID, integer_of(order_text)),
            "is_rejected": reason_text.isNotNull(),
        }
    )


def is_closed_by_agent() -> Column:
    """Return a predicate that matches closed tickets with an assigned agent."""
    return (F.col("status_id") == TICKET_CLOSED) & (F.col("assigned_to") != NO_AGENT)


def outcome() -> Column:
    """Return the ticket outcome label used in the support reports."""
    return F.when(F.col("is_rejected"), "reject").otherwise("success")


def latest_tickets(ticket_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest ticket per ``order_id`` with ``ticket_id``, ``created_at`` and ``columns``.

    A null timestamp sorts as the latest, and ties are broken by the highest ticket ID.
    """
    order_tickets_df = tickets(ticket_df).filter(F.col("order_id").isNotNull())
    return get_latest_per_key(
        order_tickets_df.select("order_id", "ticket_id", "created_at", *columns),
        ["order_id"],
        order_by_time_then_id("created_at", "ticket_id"),
    )
