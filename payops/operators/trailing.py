"""Sums over trailing time windows, at a cost independent of the window duration.

A sliding window frame is re-aggregated for every row, which is quadratic for a hot key. This module
derives each sum from running totals instead.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payops.functions.timestamps import epoch_micros, to_micros
from payops.operators.ordered import OrderedGroups
from payops.operators.skew import HotKeys

SumSpecs = dict[str, tuple[Column, int]]


def trailing_sums(
    rows: DataFrame,
    keys: Sequence[str],
    time_column: str,
    id_column: str,
    **sums: tuple[Column, timedelta]
) -> DataFrame:
    """Add the per-key sum of each non-null value over the window ``(time - duration, time]``.

    ``id_column`` must be unique. ``rows`` is read several times, so it should be a table scan or a
    materialized DataFrame.
    """
    sum_specs = {
        name: (value, to_micros(duration)) for name, (value, duration) in sums.items()
    }
    non_hot_rows, hot_rows = HotKeys.of(rows, keys).split(
        rows.withColumn("_time", epoch_micros(time_column))
    )
    result = _trailing_sums_unsliced(non_hot_rows, keys, sum_specs)
    if hot_rows is not None:
        result = result.unionByName(
            _trailing_sums_sliced(hot_rows, keys, id_column, sum_specs)
        )
    return result.drop("_time")


def _trailing_sums_unsliced(
    rows: DataFrame, keys: Sequence[str], sums: SumSpecs
) -> DataFrame:
    time_window = Window.partitionBy(*keys).orderBy("_time")

    def running_total(value: Column, offset: int) -> Column:
        frame = time_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    return rows.withColumns(
        {
            name: running_total(v, 0) - running_total(v, -duration)
            for name, (v, duration) in sums.items()
        }
    )


def _trailing_sums_sliced(
    rows: DataFrame, keys: Sequence[str], id_column: str, sums: SumSpecs
) -> DataFrame:
    """Compute trailing sums as a running total of deltas, since a window may span many slices.

    Each value is added at its row's timestamp and subtracted one window duration later. The original
    row sorts after all deltas with the same timestamp, so its running total is the trailing sum.
    """
    offsets = F.lit(
        [0, *sorted({duration for _, duration in sums.values()}), None]
    ).cast("array<bigint>")
    offset = F.col("_delay")
    events = rows.withColumn("_delay", F.explode(offsets)).withColumns(
        {
            "_at": F.col("_time") + F.coalesce(offset, F.lit(0)),
            "_is_row": offset.isNull(),
        }
    )
    ordered_events = OrderedGroups.of(events, keys, ["_at", "_is_row", id_column])
    totals = ordered_events.running_sum(
        **{
            name: F.when(offset == 0, value)
            .when(offset == duration, -value)
            .otherwise(0)
            for name, (value, duration) in sums.items()
        }
    )
    return totals.rows.filter("_is_row").select(*rows.columns, *sums)
