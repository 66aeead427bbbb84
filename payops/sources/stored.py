"""Versioned Parquet result tables with atomic commits.

Rows are first written to a new folder under ``data/``, then committed by a numbered manifest under
``versions/`` that lists the table's data folders. A job that fails at any point leaves the previous
version intact, and a DataFrame stays pinned to the snapshot it was read from. Concurrent writers
are not supported.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payops.functions.measures import null_as_false
from payops.operators.skew import null_safe_join_condition, prefix_columns
from payops.sources import files

# Compact append or merge folders once their count exceeds this limit, to keep reads cheap.
MAX_FOLDERS = 16

# Rewrite the whole table only once its merge deltas reach this fraction of the base data size.
REWRITE_SHARE = 0.25


@dataclass(frozen=True)
class _TableVersion:
    """A table snapshot: base data in ``parts``, with the deltas in ``merges`` applied in order."""

    number: int = 0
    marks: dict = field(default_factory=dict)
    schema: dict | None = None
    partition_by: str | None = None
    parts: list[str] = field(default_factory=list)
    merges: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


class StoredTable:
    """The versioned table ``name`` in ``folder``. Merges require a ``key`` and are null-safe.

    The key is stored in the manifest, so readers need not supply it. Files are sorted by
    ``sort_by``, so selective filters on that column can skip Parquet pages.

    Each write may record commit metadata in ``marks``, such as its run date or batch. It is
    committed atomically with the data, which lets jobs detect work that is already done.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: Sequence[str] = (),
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = files.join_path(folder, name)
        self.key = list(key)
        self.sort_by = sort_by
        self._seen = 0

    @property
    def version(self) -> int:
        """The latest version number, or 0 if the table does not exist.

        Versions are consecutive, so exponential search finds the latest without listing files.
        """
        step = 1
        while step:
            if files.exists(self.spark, self._version_file(self._seen + step)):
                self._seen, step = self._seen + step, 2 * step
            else:
                step //= 2
        return self._seen

    @property
    def marks(self) -> dict:
        """The commit metadata of the latest version."""
        return self._current().marks

    def read(
        self, where: Column | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot or a given ``version``. ``where`` is a predicate on the key."""
        snapshot = self._current() if version is None else self._content(version)
        if not snapshot.number:
            raise FileNotFoundError(f"table {self.path} has not been written yet")
        return self._rows(snapshot, where)

    def read_or(self, initial: DataFrame) -> DataFrame:
        """Read the latest snapshot, or return ``initial`` if the table does not exist yet."""
        return self.read() if self.version else initial

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        marks: dict | None = None,
    ) -> None:
        """Overwrite the table with ``rows``."""
        empty_snapshot = _TableVersion(
            self.version, schema=rows.schema.jsonValue(), partition_by=partition_by
        )
        self._commit(
            replace(empty_snapshot, parts=[self._write(rows, partition_by)]), marks
        )

    def replace_sifted(
        self,
        rows: DataFrame,
        is_valid: Column,
        quarantine: "StoredTable",
        evidence: Sequence[str],
    ) -> None:
        """Overwrite this table with the valid rows and ``quarantine`` with all other rows.

        The input is evaluated once, so each row goes to exactly one table even if the source is
        changing. The diagnostic columns in ``evidence`` are kept only in the quarantine table.
        """
        name = uuid4().hex
        flagged_df = rows.withColumn("is_sound", null_as_false(is_valid)).withColumns(
            {column: F.when(~F.col("is_sound"), F.col(column)) for column in evidence}
        )
        flagged_df.write.partitionBy("is_sound").parquet(self._data(name))
        valid_part = f"{name}/is_sound=true"
        invalid_part = f"{name}/is_sound=false"
        for part in (valid_part, invalid_part):
            files.make_folder(self.spark, self._data(part))
        files.move(self.spark, self._data(invalid_part), quarantine._data(name))
        for table, df, part in [
            (quarantine, rows, name),
            (self, rows.drop(*evidence), valid_part),
        ]:
            table._commit(
                _TableVersion(table.version, schema=df.schema.jsonValue(), parts=[part])
            )

    def append(self, rows: DataFrame, *, marks: dict | None = None) -> None:
        """Append rows to an unpartitioned table that has no key."""
        current = self._current()
        if self.key or current.partition_by:
            raise ValueError(
                f"{self.path} has a key or partitions, so it takes no appends"
            )
        parts = [*current.parts, self._write(rows)]
        if len(parts) > MAX_FOLDERS:
            parts.sort(key=self._size, reverse=True)
            large_parts = parts[: MAX_FOLDERS // 2]
            small_parts = parts[MAX_FOLDERS // 2 :]
            parts = [*large_parts, self._write(self._load(small_parts, rows.schema))]
        self._commit(
            replace(current, schema=rows.schema.jsonValue(), parts=parts), marks
        )

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        *,
        marks: dict | None = None,
    ) -> None:
        """Delete rows whose keys appear in ``upserts`` or ``deletes``, then insert ``upserts``.

        This is merge-on-read: only changed rows are written, and reads apply these deltas to the
        base data until they are large enough to justify rewriting the table.
        """
        if not self.key:
            raise ValueError(f"{self.path} needs a key to be merged into")
        current = self._current()
        if not current.number:
            self.replace(upserts, marks=marks)
            return
        columns = StructType.fromJson(current.schema).names
        changes_df = upserts.select(*columns, F.lit(False).alias("_deleted"))
        if deletes is not None:
            tombstones_df = deletes.select(*self.key, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        merged = replace(
            current, key=self.key, merges=[*current.merges, self._write(changes_df)]
        )
        self._commit(
            self._combined(merged) if len(merged.merges) > MAX_FOLDERS else merged,
            marks,
        )

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the latest snapshot, for retention cleanup."""
        current = self._current()
        referenced = {part.split("/")[0] for part in [*current.parts, *current.merges]}
        return [
            self._data(n)
            for n in files.list_folder(self.spark, self._data())
            if n not in referenced
        ]

    def _data(self, *names: str) -> str:
        return files.join_path(self.path, "data", *names)

    def _version_file(self, number: int) -> str:
        return files.join_path(self.path, "versions", f"{number:010d}.json")

    def _content(self, number: int) -> _TableVersion:
        manifest_json = (
            files.read_text(self.spark, self._version_file(number)) if number else "{}"
        )
        return _TableVersion(**{"key": self.key, **json.loads(manifest_json)})

    def _current(self) -> _TableVersion:
        return self._content(self.version)

    def _commit(self, snapshot: _TableVersion, marks: dict | None = None) -> None:
        new_snapshot = replace(
            snapshot, number=snapshot.number + 1, marks=marks or {}, key=self.key
        )
        files.create_text_file(
            self.spark,
            self._version_file(new_snapshot.number),
            json.dumps(asdict(new_snapshot)),
        )

    def _write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        name = uuid4().hex
        if partition_by is None:
            writer = (
                rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows
            ).write
        else:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            writer = rows.hint("rebalance", partition_by).write.partitionBy(
                partition_by
            )
        writer.parquet(self._data(name))
        return name

    def _load(
        self, names: list[str], schema: StructType, where: Column | None = None
    ) -> DataFrame:
        df = (
            self.spark.read.schema(schema)
            .parquet(*map(self._data, names))
            .select(*schema.names)
        )
        return df if where is None else df.filter(where)

    def _size(self, *names: str) -> int:
        return sum(files.size_in_bytes(self.spark, self._data(name)) for name in names)

    def _combined(self, snapshot: _TableVersion) -> _TableVersion:
        if self._size(*snapshot.merges) < REWRITE_SHARE * self._size(*snapshot.parts):
            return replace(snapshot, merges=[self._write(self._net_changes(snapshot))])
        compacted_part = self._write(self._rows(snapshot), snapshot.partition_by)
        return replace(snapshot, parts=[compacted_part], merges=[])

    def _net_changes(
        self, snapshot: _TableVersion, where: Column | None = None
    ) -> DataFrame:
        """Return the rows from the latest merge for each changed key."""
        schema = StructType.fromJson(snapshot.schema).add("_deleted", "boolean")
        if len(snapshot.merges) == 1:
            return self._load(snapshot.merges, schema, where)
        delta_dfs = [
            self._load([name], schema, where).withColumn("_merge", F.lit(merge_index))
            for merge_index, name in enumerate(snapshot.merges)
        ]
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        latest_merge_df = changes_df.groupBy(*snapshot.key).agg(
            F.max("_merge").alias("_merge")
        )
        is_superseded = null_safe_join_condition(snapshot.key, "_last") & (
            F.col("_merge") < F.col("_last_merge")
        )
        return changes_df.join(
            prefix_columns(latest_merge_df, "_last"), is_superseded, "left_anti"
        ).drop("_merge")

    def _rows(self, snapshot: _TableVersion, where: Column | None = None) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        key = snapshot.key
        base_df = self._load(snapshot.parts, schema, where)
        if not snapshot.merges:
            return base_df
        changed_keys_df = (
            self._load(snapshot.merges, schema, where).select(*key).distinct()
        )
        unchanged_df = base_df.join(
            prefix_columns(changed_keys_df, "_new"),
            null_safe_join_condition(key, "_new"),
            "left_anti",
        )
        upserts_df = (
            self._net_changes(snapshot, where)
            .filter(~F.col("_deleted"))
            .drop("_deleted")
        )
        return unchanged_df.unionByName(upserts_df)
