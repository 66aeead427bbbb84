"""A matrix-free solver for linear systems that are too large to build explicitly."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.functions.measures import total
from payops.sources.scratch import materialize

# Convergence threshold for the residual norm, relative to the norm of the right-hand side.
TOLERANCE = 1e-10


def _dot(df: DataFrame, left: Column, right: Column) -> float:
    return df.agg(total(left * right)).first()[0]


def conjugate_gradients(
    matvec: Callable[[DataFrame], DataFrame], rhs: DataFrame
) -> DataFrame:
    """Solve ``A x = rhs``, where ``matvec`` applies the symmetric positive definite matrix ``A``.

    A vector is a DataFrame of two columns, an id and a value. Only dot products are collected.
    """
    key_col, value_col = rhs.columns
    solution = F.col("solution")
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("image")
    state = rhs.withColumns(
        {
            "solution": F.lit(0.0),
            "residual": F.col(value_col),
            "direction": F.col(value_col),
        }
    )
    norm_sq = initial_norm_sq = _dot(state, residual, residual)
    while norm_sq > initial_norm_sq * TOLERANCE**2:
        products = matvec(state.select(key_col, direction.alias(value_col))).toDF(
            key_col, "image"
        )
        state = materialize(state.drop("image").join(products, key_col))
        step = norm_sq / _dot(state, direction, product)
        state = state.withColumns(
            {
                "solution": solution + step * direction,
                "residual": residual - step * product,
            }
        )
        prev_norm_sq = norm_sq
        norm_sq = _dot(state, residual, residual)
        state = state.withColumn(
            "direction", residual + norm_sq / prev_norm_sq * direction
        )
    return state.select(key_col, solution.alias(value_col))
