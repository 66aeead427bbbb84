"""Schema definitions and validation for the source tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_AMOUNT = DecimalType(18, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INVOICE_FIELDS = {
    "payer_id": _TEXT,
    "client_id": _ID,
    "currency_id": _ID,
    "status_id": _ID,
    "engine_id": _ID,
    "error_code": IntegerType(),
    "fail_cause": _TEXT,
    "amount": _AMOUNT,
    "created_at": _TIME,
}

SCHEMAS = {
    "invoice": _schema(id=_ID, **INVOICE_FIELDS),
    "withdraw": _schema(
        id=_ID,
        extra=_TEXT,
        client_id=_ID,
        currency_id=_ID,
        status_id=_ID,
        engine_ids=ArrayType(_ID),
        amount=_AMOUNT,
        created_at=_TIME,
    ),
    "ticket": _schema(
        id=_ID, status_id=_ID, assigned_to=_ID, ticket_info=_TEXT, created_at=_TIME
    ),
    "appeal": _schema(
        id=_ID, order_id=_ID, decline_reason_id=_ID, created_at=_TIME, updated_at=_TIME
    ),
    "invoice_change": _schema(
        change_id=_ID, op=_TEXT, changed_at=_TIME, invoice_id=_ID, **INVOICE_FIELDS
    ),
    "report_request": _schema(
        id=_ID, payer_id=_TEXT, client_name=_TEXT, start_date=_TEXT, end_date=_TEXT
    ),
    "client": _schema(id=_ID, name=_TEXT),
    "currency_list": _schema(id=_ID, system_name=_TEXT),
    "invoice_status_list": _schema(id=_ID, system_name=_TEXT),
    "withdraw_status_list": _schema(id=_ID, system_name=_TEXT),
    "appeal_decline_reason_list": _schema(id=_ID, display_name=_TEXT),
    "error_code_list": _schema(rule_no=_ID, error_code=IntegerType(), label=_TEXT),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def check_schema(name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` on missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
