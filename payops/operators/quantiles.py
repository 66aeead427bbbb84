"""Exact quantiles for groups of any size.

Spark's built-in exact percentiles hold all values of a group in one task's memory. This module
counts each distinct value instead and derives the quantiles from the cumulative counts.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.operators.ordered import OrderedGroups


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, including null, with its count as ``rows``.

    ``rows_through`` is the cumulative count of the group's non-null values through this one, and
    ``group_rows`` is their total count. ``df`` should be a scan or a materialised DataFrame.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows"))
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("rows")).otherwise(0)
    groups = OrderedGroups.of(counts, keys, [value_col], like=df)
    return (
        groups.running_sum(rows_through=non_null_count)
        .overall(F.sum, group_rows=non_null_count)
        .rows
    )


def quantile(value: Column, q: Fraction) -> Column:
    """Return the smallest value whose cumulative fraction of rows is at least ``q``.

    Use as an aggregate over the output of ``compute_distribution``.
    """
    reaches_quantile = (
        F.col("rows_through") * q.denominator >= F.col("group_rows") * q.numerator
    )
    return F.min(F.when(reaches_quantile, value))
