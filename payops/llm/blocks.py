"""Salted cogroup for arbitrarily large groups whose rows all need the same few reference rows."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Reference rows are replicated in two stages so no single task has to write all of a group's copies.
_FAN_OUT = 512


def assign_block(num_blocks: Column | str) -> Column:
    """Assign each row to one of ``num_blocks`` blocks by hashing its ``id``."""
    return F.pmod(F.xxhash64("id"), num_blocks)


def is_sampled(group_col: str, sample_size: Column | int) -> Column:
    """Flag a deterministic sample of about ``sample_size`` rows per group of size ``members``."""
    return F.pmod(F.xxhash64("id", group_col), "members") < sample_size


def cogroup_by_block(
    members_df: DataFrame,
    reference_df: DataFrame,
    group_col: str,
    func: Callable[[pa.Table, pa.Table], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each block of a group's members and all of that group's reference rows.

    ``func`` returns a dict of output columns. Both inputs need a ``blocks`` column with the group's
    block count. Groups without reference rows produce no output.
    """

    def process_block(block: pa.Table, reference_rows: pa.Table) -> pa.Table:
        if not (block.num_rows and reference_rows.num_rows):
            return schema.empty_table()
        return pa.table(func(block, reference_rows), schema=schema)

    first_block = F.col("first_block")
    last_block = F.col("blocks").cast("long") - 1
    replicated_df = (
        reference_df.withColumn(
            "first_block", F.explode(F.sequence(F.lit(0), last_block, F.lit(_FAN_OUT)))
        )
        .repartition(group_col, first_block)
        .withColumn(
            "block",
            F.explode(
                F.sequence(first_block, F.least(first_block + _FAN_OUT - 1, last_block))
            ),
        )
    )
    return (
        members_df.withColumn("block", assign_block("blocks"))
        .groupBy(group_col, "block")
        .cogroup(replicated_df.groupBy(group_col, "block"))
        .applyInArrow(process_block, from_arrow_schema(schema))
    )
