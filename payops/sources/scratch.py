"""Working folders in the cluster's shared storage, named by ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from payops.sources import files

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "passing_steps", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder accessible to all executors. Only local mode may omit the checkpoint dir."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{Path(tempfile.gettempdir()).resolve()}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a temporary output folder for a one-off run."""
    if output is not None:
        return str(output)
    return files.make_temp_folder(spark, get_shared_folder(spark), "payops-output-")


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so long-running streams do not leak it."""
    with files.passing_folder(
        spark, get_shared_folder(spark), "payops-steps-"
    ) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def _make_scratch_folder(spark: SparkSession) -> str:
    if parent := _scoped_scratch_folder.get():
        return files.join_path(parent, uuid4().hex)
    return files.make_temp_folder(spark, get_shared_folder(spark), "payops-step-")


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics. The files are kept until the application exits. ``spark`` is the
    session used to read them back and defaults to ``df.sparkSession``.
    """
    spark = spark or df.sparkSession
    folder = _make_scratch_folder(spark)
    df.write.parquet(folder, mode="append")
    return spark.read.schema(df.schema).parquet(folder)


def materialize_partitioned(df: DataFrame, flag_col: str) -> DataFrame:
    """Materialize ``df`` partitioned by the boolean ``flag_col`` to enable partition pruning."""
    spark = df.sparkSession
    folder = _make_scratch_folder(df.sparkSession)
    previous_max_writers = spark.conf.get(_MAX_WRITERS_CONFIG_KEY)
    # To avoid a sort, allow more concurrent writers than partition values (true, false and null).
    spark.conf.set(_MAX_WRITERS_CONFIG_KEY, 4)
    try:
        df.write.parquet(folder, mode="append", partitionBy=flag_col)
    finally:
        spark.conf.set(_MAX_WRITERS_CONFIG_KEY, previous_max_writers)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_and_count(
    df: DataFrame, counted: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or only those matching the ``counted`` predicate."""
    materialized_df = materialize(df)
    return (
        materialized_df,
        (
            materialized_df if counted is None else materialized_df.filter(counted)
        ).count(),
    )
