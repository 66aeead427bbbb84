"""Appeals against an order's outcome. An appeal references an order id but has no order type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.operators.latest import order_by_time_then_id, get_latest_per_key
from payops.sources.tables import Tables

FORGED_RECEIPT = "Поддельный чек"
REUSED_RECEIPT = "Повторный чек"

# Decline reasons counted by the daily client report, in column order.
REPORTED_REASONS = (
    "Изображение не является чеком",
    FORGED_RECEIPT,
    "Неправильная дата/время",
    "Не совпадают реквизиты",
    "Другой получатель",
    "Запросите, пожалуйста, выписку",
    "Автоотклонение",
    REUSED_RECEIPT,
)


def get_latest_appeals(
    appeals: DataFrame, *columns: str, **aggregations: Column
) -> DataFrame:
    """Return each order id's latest appeal: ``appeal_id``, ``decline_reason_id`` and ``columns``.

    Appeals are ordered by ``effective_at``, the last decision time falling back to the filing
    time. A null ``effective_at`` sorts as the latest, and ties are broken by the highest id.
    """
    appeals_with_order_id = appeals.filter(F.col("order_id").isNotNull()).select(
        "order_id",
        F.col("id").alias("appeal_id"),
        F.coalesce("updated_at", "created_at").alias("effective_at"),
        "decline_reason_id",
        *columns,
    )
    sort_keys = order_by_time_then_id("effective_at", "appeal_id")
    return get_latest_per_key(
        appeals_with_order_id, ["order_id"], sort_keys, **aggregations
    )


def with_reason(df: DataFrame, tables: Tables) -> DataFrame:
    """Add ``reason`` by looking up ``decline_reason_id``; null if the id is null or unmatched."""
    reasons = tables.lookup("appeal_decline_reason_list").toDF(
        "decline_reason_id", "reason"
    )
    return df.join(reasons, "decline_reason_id", "left")


def with_appeal_flag(orders: DataFrame, appeals: DataFrame) -> DataFrame:
    """Add ``is_appealed``: whether any appeal references the order's id."""
    appealed_orders = (
        appeals.select("order_id").distinct().withColumn("is_appealed", F.lit(True))
    )
    return orders.join(appealed_orders, "order_id", "left").fillna(
        {"is_appealed": False}
    )
