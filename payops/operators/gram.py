"""The Gram matrix of a tall, sparse matrix, such as payers by clients or payers by engines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum rows and columns that a task multiplies at once, unless a single row is wider.
BLOCK_ROWS = 8192
BLOCK_COLUMNS = 512


def compute_gram_matrix(
    entries: DataFrame, row: str, column: str, value: Column
) -> DataFrame:
    """Compute the dot product of each pair of matrix columns ``a <= b`` as ``product``.

    ``entries`` has one positive value per row and column. The number of rows is unbounded; columns
    are integer ids from a bounded set, which limits the row size. Rows are never exploded into
    pairs: tasks multiply blocks of thousands of rows, and only the partial sums are shuffled.
    """

    # Nested functions are pickled by value, so executors do not need this package installed.
    def multiply_block(rows: pa.ListArray) -> Iterator[pa.RecordBatch]:
        cells = rows.flatten()
        col_ids, col_indices = np.unique(
            cells.field("id").to_numpy(), return_inverse=True
        )
        if len(rows) > BLOCK_ROWS or (len(col_ids) > BLOCK_COLUMNS and len(rows) > 1):
            yield from multiply_block(rows[: len(rows) // 2])
            yield from multiply_block(rows[len(rows) // 2 :])
            return
        block = np.zeros((len(rows), len(col_ids)))
        row_indices = np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy())
        block[row_indices, col_indices] = cells.field("value").to_numpy()
        for offset in range(0, len(col_ids), BLOCK_COLUMNS):
            products = np.triu(
                block[:, offset : offset + BLOCK_COLUMNS].T @ block[:, offset:]
            )
            a, b = np.nonzero(products)
            yield pa.record_batch(
                {
                    "a": col_ids[offset + a],
                    "b": col_ids[offset + b],
                    "product": products[a, b],
                }
            )

    def multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from multiply_block(batch.column("cells"))

    cell = F.struct(
        F.col(column).cast("bigint").alias("id"), value.cast("double").alias("value")
    )
    matrix = (
        entries.groupBy(row).agg(F.collect_list(cell).alias("cells")).select("cells")
    )
    partial_sums = matrix.mapInArrow(
        multiply_batches, "a bigint, b bigint, product double"
    )
    return partial_sums.groupBy("a", "b").agg(F.sum("product").alias("product"))
