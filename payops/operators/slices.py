"""Range partitioning of large groups into evenly sized slices.

Slice boundaries are sampled rows, one per slice. Each row is assigned to a slice by binary search
over the boundaries. ``Bucketizer`` searches on a single numeric value, so sort columns are processed
one at a time: later columns are used only if boundaries tie on the earlier ones.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, TimestampNTZType

from payops.functions.timestamps import epoch_micros
from payops.operators.skew import null_safe_join_condition, prefix_columns

# Column names for a row's group ID (null unless the group is large) and its slice ID.
GROUP, SLICE = "_group", "_slice"

_NULL_SORT_VALUE = -sys.float_info.max
_DOUBLE_EXACT_INT_LIMIT = 2**53


def _sort_keys_as_doubles(rows: DataFrame, order_by: Sequence[str]) -> list[Column]:
    """Cast the leading sort columns to doubles, stopping before a string or after a decimal."""
    sort_keys = []
    for name in order_by:
        data_type = rows.schema[name].dataType
        if isinstance(data_type, StringType):
            break
        numeric_value = (
            epoch_micros(name)
            if isinstance(data_type, TimestampNTZType)
            else F.col(name)
        )
        # Adding zero normalizes -0.0 to 0.0, since sorting treats them as equal.
        sort_keys.append(
            F.coalesce(numeric_value.cast("double") + 0.0, F.lit(_NULL_SORT_VALUE))
        )
        if isinstance(data_type, DecimalType):
            break
    return sort_keys


def _rank_by_boundaries(
    rows: DataFrame, value: Column, boundaries: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the rows with the ``_rank`` of ``value`` among the boundaries, and the boundary ranks.

    Each distinct boundary gets its own rank, as does each interval between adjacent boundaries.
    """
    splits = np.unique(
        [-np.inf, *boundaries, *np.nextafter(boundaries, np.inf), np.inf]
    )
    bucketizer = Bucketizer(
        splits=splits.tolist(), inputCol="_value", outputCol="_rank"
    )
    ranked = bucketizer.transform(rows.withColumn("_value", value).drop("_rank"))
    return ranked.drop("_value"), np.searchsorted(splits, boundaries)


def _with_group_id(rows: DataFrame, keys: Sequence[str], groups: pa.Table) -> DataFrame:
    if not keys:
        return rows.withColumn(GROUP, F.lit(0))
    schema = prefix_columns(rows.select(*keys), "_cut_").schema.add(GROUP, "long")
    group_ids = pa.table(
        [*groups.select(keys).columns, np.arange(len(groups))], names=schema.names
    )
    large_groups = F.broadcast(rows.sparkSession.createDataFrame(group_ids, schema))
    return rows.join(
        large_groups, null_safe_join_condition(keys, "_cut_"), "left"
    ).select(*rows.columns, GROUP)


def with_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sample: DataFrame,
    samples_per_slice: int,
) -> DataFrame:
    """Add ``GROUP`` and ``SLICE``, with a boundary every ``samples_per_slice`` sampled rows per group.

    Within a group, slice IDs are non-decreasing in sort order. String columns are not used for
    boundaries, so the timestamp, numeric or boolean columns before the first string column in
    ``order_by`` should distinguish most rows.
    """
    sort_keys = _sort_keys_as_doubles(rows, order_by)
    sorted_samples = F.sort_array(F.collect_list(F.array(*sort_keys)))
    boundary_samples = F.filter(sorted_samples, lambda _, i: i % samples_per_slice == 0)
    groups = sample.groupBy(*keys).agg(boundary_samples.alias("_cuts")).toArrow()
    boundaries = [
        [i, *bound]
        for i, group_bounds in enumerate(groups["_cuts"].to_pylist())
        for bound in group_bounds
    ]
    boundary_slices, *boundary_sort_keys = np.reshape(
        boundaries, (-1, 1 + len(sort_keys))
    ).T

    sliced = _with_group_id(rows, keys, groups).withColumn(
        SLICE, F.coalesce(GROUP, F.lit(-1.0))
    )
    # Each sort key subdivides the current slices. Boundaries are ranked the same way as rows.
    rank_stride = 2 * len(boundaries) + 1
    for sort_key, boundary_values in zip(sort_keys, boundary_sort_keys, strict=True):
        if len(np.unique(boundary_slices)) == len(boundaries):
            break
        sliced, boundary_ranks = _rank_by_boundaries(sliced, sort_key, boundary_values)
        composite_rank = F.col(SLICE) * rank_stride + F.col("_rank")
        sliced, boundary_slices = _rank_by_boundaries(
            sliced, composite_rank, boundary_slices * rank_stride + boundary_ranks
        )
        sliced = sliced.withColumn(SLICE, F.col("_rank"))
        # Distinct values this large can round to the same double, so later keys must not break ties.
        if np.any(
            np.abs(boundary_values[boundary_values != _NULL_SORT_VALUE])
            >= _DOUBLE_EXACT_INT_LIMIT
        ):
            break
    return sliced.select(*rows.columns, GROUP, F.col(SLICE).cast("int").alias(SLICE))
