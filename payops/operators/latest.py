"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_by_time_then_id(time_col: str, id_col: str) -> list[Column]:
    """Return sort keys that treat a null timestamp as latest and break ties by highest id."""
    return [F.col(time_col).isNull(), F.col(time_col), F.col(id_col)]


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    **aggregates: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order_by``, plus ``aggregates`` over all its rows.

    Uses an aggregation rather than a window, so hot keys are reduced before the shuffle.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    grouped = rows.groupBy(*keys).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "_latest.*", *aggregates)
