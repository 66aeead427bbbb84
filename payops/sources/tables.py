"""Read source tables from files or the catalog using their declared schemas."""

from abc import ABC, abstractmethod
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.operators.skew import MAX_BROADCAST_ROWS
from payops.sources import files
from payops.sources.schemas import SCHEMAS, check_schema
from payops.sources.stored import StoredTable

MAX_BROADCAST_FILE_BYTES = 4 * 1024 * 1024

# Optional partition column holding the date of ``created_at``.
DAY_COLUMN = "created_day"


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the table's declared columns and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in SCHEMAS[name]
        )
    )


class Tables(ABC):
    """Base class for source table readers."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def _as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema reported by the underlying storage."""

    def _scan(self, name: str) -> DataFrame:
        return self._as_stored(name)

    def _is_small(self, name: str) -> bool:
        return (
            self.read(name).limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
        )

    def read(
        self, name: str, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the table with its declared schema.

        ``start_date`` and ``end_date`` are inclusive creation dates used for partition pruning.
        Tables not partitioned by day are read in full, so callers must still filter.
        """
        df = self._scan(name)
        if start_date and DAY_COLUMN in df.columns:
            df = df.filter(F.col(DAY_COLUMN) >= start_date)
        if end_date and DAY_COLUMN in df.columns:
            df = df.filter(F.col(DAY_COLUMN) <= end_date)
        return _cast_to_schema(df, name)

    def lookup(self, name: str) -> DataFrame:
        """Read a lookup table, broadcasting it to avoid a shuffle if it is small enough."""
        df = self.read(name)
        return F.broadcast(df) if self._is_small(name) else df

    def check(self, *names: str) -> None:
        """Raise ``SchemaError`` if any of the tables does not match its declared schema."""
        for name in names:
            check_schema(name, self._as_stored(name).schema)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        raise NotImplementedError(f"{type(self).__name__} cannot be read as a stream")


class ParquetTables(Tables):
    """Source tables stored in a folder, each as a file or subfolder named ``<table>.parquet``.

    ``files_per_batch`` limits the number of new files per streaming micro-batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        super().__init__(spark)
        self.folder = str(folder)
        self.files_per_batch = files_per_batch

    def _path(self, name: str) -> str:
        return files.join_path(self.folder, f"{name}.parquet")

    def _as_stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def _is_small(self, name: str) -> bool:
        return (
            files.size_in_bytes(self.spark, self._path(name))
            <= MAX_BROADCAST_FILE_BYTES
        )

    def stream(self, name: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self._path(name)
        if files.is_file(self.spark, path):
            # The streaming file source only accepts a single file as a glob, hence the braces.
            path = files.join_path(self.folder, f"{{{name}.parquet}}")
        return _cast_to_schema(reader.parquet(path), name)


class CatalogTables(Tables):
    """Tables or views in the Spark catalog. ``names`` overrides their default catalog names."""

    def __init__(self, spark: SparkSession, names: dict[str, str] | None = None):
        super().__init__(spark)
        self.names = names or {}

    def _as_stored(self, name: str) -> DataFrame:
        return self.spark.table(self.names.get(name, name))

    def stream(self, name: str) -> DataFrame:
        return _cast_to_schema(
            self.spark.readStream.table(self.names.get(name, name)), name
        )


class ExtractedTables(Tables):
    """Copies of the source tables written to a folder by the extract jobs."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder)

    def _as_stored(self, name: str) -> DataFrame:
        return StoredTable(self.spark, self.folder, name).read()


Source = str | PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's ``source`` to ``Tables``, treating a path as a folder of Parquet tables."""
    return source if isinstance(source, Tables) else ParquetTables(spark, str(source))
