"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from payops.llm.batches import BATCH_SETTING, BATCH_SIZE
from payops.sources import files
from payops.sources.scratch import get_shared_folder

# Clean up shuffle files as soon as a checkpoint is written, and send small batches to Python.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    BATCH_SETTING: BATCH_SIZE,
}

# A row can be several megabytes, so check page sizes often and keep row groups small.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


@contextmanager
def _use_step_settings(spark: SparkSession) -> Iterator[None]:
    previous_conf = {name: spark.conf.get(name, None) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class CheckpointStore:
    """A folder of Parquet checkpoints holding one operator's intermediate results."""

    folder: str

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame backed by the written files."""
        spark = df.sparkSession
        path = files.join_path(self.folder, uuid4().hex)
        with _use_step_settings(spark):
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def append_bucketed(
        self, name: str, df: DataFrame, key: str, num_buckets: int
    ) -> DataFrame:
        """Append to a named checkpoint and return all its rows.

        The result is bucketed by ``key``, so joins and aggregations on it need no shuffle.
        """
        spark = df.sparkSession
        table = f"payops_step_{uuid4().hex}"
        options = ", ".join(
            f"'{option}' '{value}'" for option, value in _PARQUET_OPTIONS.items()
        )
        spark.sql(
            f"CREATE TABLE {table} ({df.schema.toDDL().replace(' NOT NULL', '')}) USING parquet "
            f"OPTIONS ({options}) CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION :path",
            {"path": files.join_path(self.folder, name)},
        )
        try:
            with _use_step_settings(spark):
                df.write.insertInto(table)
            return spark.table(table)
        finally:
            # The plan keeps the bucketing, and dropping an external table leaves its files.
            spark.sql(f"DROP TABLE {table}")


@contextmanager
def working_steps(spark: SparkSession) -> Iterator[CheckpointStore]:
    """Yield a temporary checkpoint store that is deleted when the context exits."""
    with files.passing_folder(
        spark, get_shared_folder(spark), "payops-steps-"
    ) as folder:
        yield CheckpointStore(files.qualify_path(spark, folder))


def materialise_until_exit(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to a temporary folder that is kept until the application exits."""
    spark = df.sparkSession
    return CheckpointStore(
        files.make_temp_folder(spark, get_shared_folder(spark), "payops-step-")
    ).store(df)
