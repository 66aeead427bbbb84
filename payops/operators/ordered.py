"""Skew-resistant window functions over groups of any size.

A window sends each group to one task, which a hot key such as the 'guest' payer would overload.
Here a large group is range-partitioned into evenly sized slices. Each slice is its own window
partition, and values from other slices are carried in through one summary row per slice. Both steps
read a materialised copy of the input, so pass only the columns you need. If there are no hot keys,
the plan is a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payops.operators.skew import (
    HotKeys,
    null_safe_join_condition,
    prefix_columns,
    get_rows_per_slice,
    sample_for_slicing,
)
from payops.operators.slices import GROUP, SLICE, with_slices
from payops.sources.scratch import materialize

_CARRY_PREFIX = "_carried_"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

Aggregate = Callable[[Column], Column]


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort all rows by ``order_by``, nulls first, and add a 1-based row number as ``output_col``.

    ``order_by`` must uniquely identify each row. ``df`` should be a scan or a materialised
    DataFrame.
    """
    row_count = df.count()
    rows_per_slice = get_rows_per_slice(df.sparkSession, row_count)
    if row_count <= rows_per_slice:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return df.withColumn(output_col, row_number).orderBy(*order_by)

    sliced = with_slices(
        df, [], order_by, *sample_for_slicing(df.select(*order_by), rows_per_slice)
    )
    # There is one offset per slice, which bounds the size of both the window and the broadcast.
    offset = F.sum("count").over(Window.orderBy(SLICE)) - F.col("count")
    offsets = sliced.groupBy(SLICE).count().select(SLICE, offset.alias("_offset"))
    # Range-partitioned slices are already in order, so the final sort needs no shuffle.
    return (
        sliced.repartitionByRange(SLICE)
        .withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(SLICE).orderBy(*order_by)),
        )
        .join(F.broadcast(offsets), SLICE, "left")
        .orderBy(SLICE, *order_by)
        .select(*df.columns, (F.col("_offset") + F.col(output_col)).alias(output_col))
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and ordered within each group. Methods add columns and can be chained."""

    sliced: DataFrame
    keys: list[str]
    order: list[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        like: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group by ``keys`` and sort by ``order_by``, nulls first.

        ``order_by`` must uniquely identify each row within a group. Slice boundaries are sampled
        from ``like``, a cheaper DataFrame with the same distribution. It defaults to ``df``, which
        should then be a scan or a materialised DataFrame.
        """
        like = df if like is None else like
        min_slice_rows = get_rows_per_slice(df.sparkSession)
        # Cache the sample briefly so that one scan yields both the hot keys and slice boundaries.
        sample, samples_per_slice = sample_for_slicing(
            like.select(*keys, *order_by), min_slice_rows
        )
        try:
            hot_keys = HotKeys.in_sample(sample.persist(), samples_per_slice, keys)
            _, hot_sample = hot_keys.split(
                sample.sample(fraction=min_slice_rows / hot_keys.slice_rows, seed=1)
            )
            if hot_sample is not None:
                df = with_slices(df, keys, order_by, hot_sample, samples_per_slice)
        finally:
            sample.unpersist()
        return cls(df, list(keys), list(order_by))

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop(GROUP, SLICE)

    @property
    def pieces(self) -> list[str]:
        """The window partition columns."""
        return [*self.keys, GROUP, SLICE] if SLICE in self.sliced.columns else self.keys

    def running_sum(self, **values: Column) -> "OrderedGroups":
        """Add each value's cumulative sum through the current row. Values must not be null."""
        return self._add(
            values,
            aggregate=F.sum,
            row_frame=_CUMULATIVE_FRAME,
            slice_frame=_PRECEDING_FRAME,
            combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
        )

    def previous(self, **values: Column) -> "OrderedGroups":
        """Add the last non-null value of each expression before the current row."""
        sort_key = F.struct(*self.order)
        return self._add(
            values,
            aggregate=lambda value: F.last(value, ignorenulls=True),
            summarize=lambda value: F.max_by(
                value, F.when(value.isNotNull(), sort_key)
            ),
            row_frame=_PRECEDING_FRAME,
            slice_frame=_PRECEDING_FRAME,
            combine=F.coalesce,
        )

    def overall(self, aggregate: Aggregate, **values: Column) -> "OrderedGroups":
        """Add ``F.sum``, ``F.min`` or ``F.max`` of each value over the row's whole group."""
        return self._add(
            values,
            aggregate=aggregate,
            row_frame=_UNBOUNDED_FRAME,
            slice_frame=_UNBOUNDED_FRAME,
            combine=lambda local, carry: F.coalesce(carry, local),
        )

    def _add(
        self,
        values: dict[str, Column],
        *,
        aggregate: Aggregate,
        row_frame: tuple[int, int],
        slice_frame: tuple[int, int],
        combine: Callable[[Column, Column], Column],
        summarize: Aggregate | None = None,
    ) -> "OrderedGroups":
        """Aggregate over ``row_frame`` within each slice and over ``slice_frame`` across slices."""

        def aggregate_over(
            window: WindowSpec, inputs: dict[str, Column]
        ) -> dict[str, Column]:
            return {
                name: aggregate(value).over(window) for name, value in inputs.items()
            }

        slice_window = (
            Window.partitionBy(*self.pieces)
            .orderBy(*self.order)
            .rowsBetween(*row_frame)
        )
        if self.pieces == self.keys:
            return replace(
                self,
                sliced=self.sliced.withColumns(aggregate_over(slice_window, values)),
            )

        materialized = materialize(self.sliced)
        windowed = materialized.withColumns(aggregate_over(slice_window, values))
        summarize = summarize or aggregate
        cross_slice_window = (
            Window.partitionBy(GROUP).orderBy(SLICE).rowsBetween(*slice_frame)
        )
        carry_df = (
            materialized.filter(F.col(GROUP).isNotNull())
            .groupBy(GROUP, SLICE)
            .agg(*(summarize(value).alias(name) for name, value in values.items()))
            .withColumns(
                aggregate_over(
                    cross_slice_window, {name: F.col(name) for name in values}
                )
            )
        )
        # Safe to broadcast: there is one summary per slice, and the number of slices is bounded.
        combined = windowed.join(
            F.broadcast(prefix_columns(carry_df, _CARRY_PREFIX)),
            null_safe_join_condition([GROUP, SLICE], _CARRY_PREFIX),
            "left",
        ).withColumns(
            {name: combine(F.col(name), F.col(_CARRY_PREFIX + name)) for name in values}
        )
        return replace(self, sliced=combined.select(*windowed.columns))
