"""Hot key detection and salted joins for skewed data.

The *slice* size is the maximum number of rows of one key that a single task should process. It is
set by ``spark.payops.sliceRows`` (default 100,000) and scales with the input so that hot keys never
fill more than ``MAX_SLICES`` slices. This bounds all data collected or broadcast here, regardless
of input size. Sampling only affects partitioning, never results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.sources.scratch import materialize_and_count

SLICE_ROWS_CONFIG_KEY = "spark.payops.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
MAX_SLICES = 16_384
SAMPLE_ROWS_PER_SLICE = 32
MAX_BROADCAST_ROWS = 100_000


def prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
    """Add a prefix to every column name."""
    return rows.toDF(*(prefix + column for column in rows.columns))


def null_safe_join_condition(keys: Sequence[str], prefix: str) -> Column:
    """Build a null-safe join condition between ``keys`` and the matching prefixed columns."""
    return reduce(
        Column.__and__, (F.col(key).eqNullSafe(F.col(prefix + key)) for key in keys)
    )


def get_rows_per_slice(spark: SparkSession, hot_rows: float = 0) -> int:
    """Return the configured slice size, raised if needed to fit ``hot_rows`` in ``MAX_SLICES``."""
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_CONFIG_KEY, str(DEFAULT_SLICE_ROWS)))
    return max(min_slice_rows, int(hot_rows / MAX_SLICES) + 1)


def sample_for_slicing(rows: DataFrame, slice_rows: int) -> tuple[DataFrame, int]:
    """Return a sample of the rows and the number of sampled rows that represent one slice."""
    samples_per_slice = min(SAMPLE_ROWS_PER_SLICE, slice_rows)
    return (
        rows.sample(fraction=samples_per_slice / slice_rows, seed=0),
        samples_per_slice,
    )


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` whose row count exceeds the slice size, with a salt count for each."""

    keys: list[str]
    slice_rows: int
    salts: DataFrame | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], count: int | None = None
    ) -> "HotKeys":
        """Detect hot keys in one scan of the key columns, skipped if ``count`` fits in a slice."""
        min_slice_rows = get_rows_per_slice(rows.sparkSession)
        if count is not None and count <= min_slice_rows:
            return cls(list(keys), min_slice_rows)
        return cls.in_sample(
            *sample_for_slicing(rows.select(*keys), min_slice_rows), keys
        )

    @classmethod
    def in_sample(
        cls, sample: DataFrame, samples_per_slice: int, keys: Sequence[str]
    ) -> "HotKeys":
        """Detect hot keys in a sample with ``samples_per_slice`` rows per minimum-size slice."""
        keys, spark = list(keys), sample.sparkSession
        min_slice_rows = get_rows_per_slice(spark)
        key_sizes = sample.groupBy(*keys).agg(
            (F.count("*") * min_slice_rows / samples_per_slice).alias("_rows")
        )
        # Keys dropped by the limit are no larger than the mean of those kept, so each fits a slice.
        largest_keys = (
            key_sizes.filter(F.col("_rows") > min_slice_rows)
            .orderBy(F.desc("_rows"))
            .limit(MAX_SLICES)
        )
        hot_key_table = largest_keys.toArrow()
        if not hot_key_table.num_rows:
            return cls(keys, min_slice_rows)
        slice_rows = get_rows_per_slice(spark, sum(hot_key_table["_rows"].to_pylist()))
        num_salts = F.ceil(F.col("_rows") / slice_rows).alias("salts")
        hot_keys = spark.createDataFrame(hot_key_table, key_sizes.schema)
        return cls(keys, slice_rows, hot_keys.select(*keys, num_salts))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split rows into (non-hot, hot) by key. The second is None if there are no hot keys."""
        if self.salts is None:
            return rows, None
        return self._join_salts(rows, "left_anti"), self._join_salts(rows, "left_semi")

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join rows to a lookup with few rows per key, using an inner, left, semi or anti join.

        A hot key's rows are distributed across its salts, and its lookup rows are replicated to each.
        """
        if self.salts is None:
            return rows.join(lookup, self.keys, how)
        num_salts = F.coalesce("_hot_salts", F.lit(1))
        # The hash is stable across task retries; the partition ID spreads out duplicate rows.
        hash_salt = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), num_salts)
        salted_rows = self._with_salt(
            rows, F.when(num_salts > 1, hash_salt).otherwise(0)
        )
        replicated_lookup = self._with_salt(
            lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_rows.join(replicated_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        return self._join_salts(rows, "left").select(*rows.columns, salt.alias("_salt"))

    def _join_salts(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys = F.broadcast(prefix_columns(self.salts, "_hot_"))
        return rows.join(hot_keys, null_safe_join_condition(self.keys, "_hot_"), how)


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup of any size with few rows per key, salting the hot keys in ``rows``.

    ``rows`` is read twice, so it should be a table scan or a materialized DataFrame.
    """
    return HotKeys.of(rows, keys).join(rows, lookup, how)


def summary_join(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key summary, using a broadcast join if it is small and salting otherwise."""
    summary, count = materialize_and_count(summary)
    if count <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(summary), list(keys), how)
    return salted_lookup_join(rows, summary, keys, how)
