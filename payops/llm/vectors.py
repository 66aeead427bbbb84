"""Helpers for vector tables, which have ``vec_id`` and ``embedding`` columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from payops.llm.arrays import get_values_and_offsets


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # This also catches null elements: array_contains returns null if it finds a null but no match.
    has_no_missing = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    return F.coalesce(
        has_no_missing & (max_abs > 0) & (max_abs < float("inf")), F.lit(False)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        get_values_and_offsets(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow, leaving zero rows unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix = matrix / np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
