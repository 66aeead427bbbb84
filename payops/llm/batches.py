"""Helpers for Python UDFs that process size-limited Arrow batches."""

import ctypes
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "7m"


def release_memory() -> None:
    """Release unused memory from the Arrow pool and the C allocator to the OS.

    Neither can reuse the other's free memory, and Python workers retain both across jobs.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def small_batch_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return an ``arrow_udf`` decorator for expensive functions over full document text.

    Batches are held off-heap in both the JVM and Python, so this sets a small batch size unless
    the session already configures one. The UDF is marked nondeterministic so it is evaluated once
    per row, however often its column is referenced.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, BATCH_SIZE))
    return lambda func: F.arrow_udf(func, return_type).asNondeterministic()
