"""Fault injection helpers for tests."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.sources.stored import StoredTable
from payops.sources.tables import ParquetTables

FAULT_MESSAGE = "fault made for the test"


def inject_fault(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails only at execution time, when tasks read its rows."""
    return df.filter(F.assert_true(F.hash(*df.columns) == 0, FAULT_MESSAGE).isNull())


class FailingTables(ParquetTables):
    """Source tables where the named table fails on its first ``failures`` reads."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, failures: int = 100
    ):
        super().__init__(spark, folder)
        self.name, self.failures = name, failures

    def _scan(self, name: str) -> DataFrame:
        df = super()._scan(name)
        if name != self.name or not self.failures:
            return df
        self.failures -= 1
        return inject_fault(df)


def raises_injected_fault() -> pytest.RaisesExc:
    """Expect a block to raise an injected fault, regardless of how Spark wraps the exception."""
    return pytest.raises(Exception, match=FAULT_MESSAGE)


@contextmanager
def crash_before_commit(name: str) -> Iterator[None]:
    """Inject and expect a crash after the named table's rows are written but before the commit."""
    original_commit = StoredTable._commit

    def failing_commit(table: StoredTable, *args: object) -> None:
        if table.path.endswith(f"/{name}"):
            raise RuntimeError(FAULT_MESSAGE)
        original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch, raises_injected_fault():
        patch.setattr(StoredTable, "_commit", failing_commit)
        yield
