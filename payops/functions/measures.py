"""Aggregates, ratios and predicates with consistent null handling across reports."""

from functools import reduce

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"


def all_not_null(*columns: str) -> Column:
    """Check whether all the columns are non-null."""
    return reduce(Column.__and__, (F.col(column).isNotNull() for column in columns))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def total(count_col: Column | str) -> Column:
    """Sum counts, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def sum_money(amount: Column | str, where: Column | None = None) -> Column:
    """Sum amounts as an exact decimal, returning 0 instead of null when there are no values."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return total(amount if where is None else F.when(where, amount)).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    numerator, denominator = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def share_of_total(count_col: str, *partition_cols: str) -> Column:
    """Return a count's share of its window partition total. Meant for small, aggregated groups."""
    return safe_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def payment_conversion(
    success_col: str, issued_col: str, allow_infinity: bool = True
) -> Column:
    """Return the conversion rate as successes per issued order.

    With no issued orders, return Infinity if there are successes and ``allow_infinity`` is set,
    and null otherwise.
    """
    fallback = F.when(F.lit(allow_infinity) & (F.col(success_col) > 0), float("inf"))
    return F.coalesce(safe_divide(success_col, issued_col), fallback)
