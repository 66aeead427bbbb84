"""Helpers for building small source tables. All test names, IDs and documents are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from payops.defaults import HISTORY_CLIENT
from payops.records.appeals import REPORTED_REASONS
from payops.sources.schemas import SCHEMAS

FORGED_REASON_ID = 2

# Small enough that even these test tables trigger hot-key handling.
SMALL_SLICE_ROWS = 25

_REASONS = [*REPORTED_REASONS, "other", "поддельный чек", "Повторный чек ", None]
_CLIENTS = [
    HISTORY_CLIENT,
    "Birch",
    HISTORY_CLIENT,
    None,
    "",
    ' Ёлка, "и"\r\nсыновья ',
    "birch",
]

LOOKUP_TABLES = {
    "client": list(enumerate(_CLIENTS, start=1)),
    "currency_list": [(1, "AAA"), (2, "BBB"), (3, "AAA"), (4, None)],
    "invoice_status_list": list(
        enumerate(["open", "paid", "cancelled", "error", "no", None], 1)
    ),
    "withdraw_status_list": list(
        enumerate(["new", "processing", "cancelled", "sent", "no"], 1)
    ),
    "appeal_decline_reason_list": list(enumerate(_REASONS, start=1)),
    "error_code_list": [
        (5, 101, "Shadowed"),
        (1, 101, "Blocked"),
        (2, 102, "Blocked"),
        (3, 103, "No funds"),
        (4, 104, "Never seen"),
    ],
}

_ORDER_DEFAULTS = {
    "client_id": 1,
    "currency_id": 1,
    "amount": "10",
    "created_at": "2025-09-10 12:00",
}
_PAYIN_DEFAULTS = {**_ORDER_DEFAULTS, "payer_id": "ann", "status_id": 2, "engine_id": 1}


def invoice(order_id: int, **fields: object) -> dict:
    """Build an invoice row, defaulting to a paid, issued payin from an active payer."""
    return {**_PAYIN_DEFAULTS, "id": order_id, **fields}


def withdraw(
    order_id: int, payer: object = "ann", wallet: object = None, **fields: object
) -> dict:
    """Build a withdraw row, defaulting to a successful payout."""
    extra = json.dumps({"payerInfo": {"userID": payer, "wallet": wallet}})
    return {
        **_ORDER_DEFAULTS,
        "id": order_id,
        "extra": extra,
        "status_id": 4,
        "engine_ids": [1],
        **fields,
    }


def ticket(
    ticket_id: int, order: object, reason: object = None, **fields: object
) -> dict:
    """Build a ticket row, defaulting to a closed ticket with an agent and a client."""
    ticket_info = json.dumps(
        {"orderID": order, "clientID": "1", "appealDeclineReasonID": reason}
    )
    defaults = {"status_id": 4, "assigned_to": 7, "created_at": "2025-09-10 13:00"}
    return {**defaults, "id": ticket_id, "ticket_info": ticket_info, **fields}


def appeal(
    appeal_id: int, order_id: int | None, reason: int | None = None, **fields: object
) -> dict:
    """Build an appeal row, defaulting to a filed appeal."""
    defaults = {
        "order_id": order_id,
        "decline_reason_id": reason,
        "created_at": "2025-09-10 14:00",
    }
    return {**defaults, "id": appeal_id, **fields}


def change(change_id: int, op: str, invoice_id: int, **fields: object) -> dict:
    """Build a change log row. Deletes omit the invoice payload."""
    entry = {"change_id": change_id, "op": op, "invoice_id": invoice_id}
    return {
        **({} if op == "D" else _PAYIN_DEFAULTS),
        **entry,
        "changed_at": "2025-09-20",
        **fields,
    }


def _coerce_value(column: str, value: object) -> object:
    if isinstance(value, str) and column.endswith("_at"):
        return datetime.fromisoformat(value)
    return Decimal(value) if isinstance(value, str) and column == "amount" else value


def add_file(folder: Path, table_name: str, rows: list) -> Path:
    """Append a Parquet file to a table. Rows are full tuples or dicts of the non-null columns."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    typed_rows = [
        {column: _coerce_value(column, value) for column, value in row.items()}
        for row in row_dicts
    ]
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(typed_rows, schema), file_path)
    return file_path


def write_tables(folder: Path, **rows: list) -> Path:
    """Write all source tables. Unspecified tables get their default lookup rows or are empty."""
    for table_name in SCHEMAS:
        add_file(
            folder, table_name, rows.get(table_name, LOOKUP_TABLES.get(table_name, []))
        )
    return folder
