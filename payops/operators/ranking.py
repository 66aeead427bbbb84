"""Ranking and top-N operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payops.operators.skew import null_safe_join_condition


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``position``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a higher ``count_col``. Nulls rank first.

    Ranks are computed over the distinct counts. Counts that sum to n have fewer than
    sqrt(2n) + 2 distinct values, which bounds the size of both the window and the broadcast.
    ``df`` is read twice.
    """
    frequencies = df.groupBy(F.col(count_col).alias(f"_ranked_{count_col}")).agg(
        F.count("*").alias("_rows")
    )
    preceding_window = Window.orderBy(
        F.desc_nulls_first(f"_ranked_{count_col}")
    ).rowsBetween(Window.unboundedPreceding, -1)
    ranks = frequencies.withColumn(
        rank_col, F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)) + 1
    )
    ranked = df.join(
        F.broadcast(ranks), null_safe_join_condition([count_col], "_ranked_")
    )
    return ranked.select(*df.columns, rank_col)
