"""Streaming state, bucketed so that each batch reads only the buckets it needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.operators.skew import summary_join
from payops.sources.stored import StoredTable

NUM_BUCKETS = 4096

_BUCKET_COLUMN = "slot"


class StateTable:
    """State rows with lookup key ``subject``, uniquely identified within a key by ``row_id``.

    Lookup keys are hashed into buckets and files are sorted by bucket, so a lookup skips the pages
    of all other buckets. Rows are upserted and deleted individually, so the rows of a hot key are
    never gathered in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        subject: Sequence[str],
        row_id: Sequence[str] = (),
    ):
        self.subject = list(subject)
        self.key = [*subject, *row_id]
        self.table = StoredTable(
            spark, folder, name, [_BUCKET_COLUMN, *self.key], sort_by=_BUCKET_COLUMN
        )

    def _slotted(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _BUCKET_COLUMN, F.pmod(F.hash(*self.subject), F.lit(NUM_BUCKETS))
        )

    def of(self, batch: DataFrame) -> DataFrame:
        """Return the state rows for the lookup keys in ``batch``, which must have the same columns."""
        buckets = [
            str(bucket)
            for (bucket,) in self._slotted(batch)
            .select(_BUCKET_COLUMN)
            .distinct()
            .collect()
        ]
        if not (buckets and self.table.version):
            return batch.limit(0)
        candidates = self.table.read(
            F.expr(f"{_BUCKET_COLUMN} IN ({', '.join(buckets)})")
        ).drop(_BUCKET_COLUMN)
        batch_keys = batch.select(*self.subject).distinct()
        return summary_join(candidates, batch_keys, self.subject, "left_semi")

    def update(
        self,
        upserts: DataFrame,
        gone: DataFrame | None = None,
        marks: dict | None = None,
    ) -> None:
        """Atomically apply ``upserts`` and delete the rows in ``gone``."""
        deletes = None if gone is None else self._slotted(gone)
        self.table.merge(self._slotted(upserts), deletes, marks=marks)
