"""Helpers for comparing job results with DuckDB queries over the same files."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from payops.definitions import build_definition_sql
from payops.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def _connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        pattern = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def query(folder: Path | str, sql: str) -> list[tuple]:
    """Run a SQL query against the tables in ``folder`` and return its rows."""
    with _connect(folder) as connection:
        return connection.sql(sql).fetchall()


def _row_sort_key(row: Sequence) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates; only floats use a tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row)
        assert all(
            map(_values_match, row, expected_row)
        ), f"found {tuple(row)}, expected {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: Path | str, sql: str) -> int:
    """Assert that the result matches the query's columns, types and rows. Return the row count."""
    with _connect(folder) as connection:
        expected = connection.sql(sql)
        types = [str(sql_type).lower() for sql_type in expected.types]
        columns = expected.columns
        rows = expected.fetchall()
    assert result.columns == columns, f"found {result.columns}, expected {columns}"
    assert [t for _, t in result.dtypes] == [
        _SPARK_TYPES.get(t, t) for t in types
    ], types
    assert_same_rows(result.collect(), rows)
    return len(rows)


def assert_matches_definition(result: DataFrame, folder: Path | str, name: str) -> int:
    """Assert that the result matches the named SQL definition. Return the row count."""
    return assert_matches_sql(result, folder, build_definition_sql(name))


def values(result: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        (tuple(row) for row in result.select(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def physical_plan(result: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each node."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def rows_scanned(result: DataFrame) -> int:
    """Return the number of rows read by file scans. The result must already have been collected."""

    def count_scanned_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_scanned_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_scanned_rows(node.plan())
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_scanned_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return count_scanned_rows(result._jdf.queryExecution().executedPlan())
