"""Write streams to stored tables with exactly-once semantics.

Spark replays the last batch after a failure. Each write is therefore either an idempotent upsert
of final values, or records the batch ID in the table's metadata and is skipped on replay.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from payops.sources import files
from payops.sources.scratch import materialize, passing_steps
from payops.sources.stored import StoredTable
from payops.streaming.state import StateTable

Transform = Callable[[DataFrame], DataFrame]

BEFORE_FIRST_BATCH = -1

# State grows with the data, so store it off-heap in RocksDB unless the session overrides this.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def batch_metadata(batch_id: int) -> dict[str, int]:
    """Return the table metadata that records a batch as committed."""
    return {"batch": batch_id}


def includes_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch has already been committed to the table."""
    last_batch_id = table.marks.get("batch")
    return last_batch_id is not None and last_batch_id >= batch_id


@contextmanager
def _use_state_store_config(spark: SparkSession) -> Iterator[None]:
    unset_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: StoredTable,
    every_seconds: int | None = None,
) -> DataFrame:
    """Call ``process_batch`` on each batch of new or changed rows, then read back ``table``.

    The callback is responsible for updating the table. The checkpoint is stored in the table's
    folder so that the two cannot be separated by accident.
    """

    def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with passing_steps(table.spark):
            process_batch(batch, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", files.join_path(table.path, "checkpoint"))
        .foreachBatch(process_batch_with_cleanup)
    )
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    with _use_state_store_config(table.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.version:
        process_batch(
            table.spark.createDataFrame([], stream.schema), BEFORE_FIRST_BATCH
        )
    return table.read()


def run_upsert_stream(
    aggregates: DataFrame, table: StoredTable, every_seconds: int | None = None
) -> DataFrame:
    """Keep a table in sync with a streaming aggregation by upserting only the changed rows."""
    return run_stream(
        aggregates, lambda batch, _: table.merge(batch), table, every_seconds
    )


def run_recompute_stream(
    events: DataFrame,
    state: StateTable,
    report: StoredTable,
    *,
    prune: Transform,
    assess: Transform,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain a report whose rows late events can invalidate, making fixed-size state insufficient.

    ``prune`` selects the events that may still affect the result, which are stored in ``state``.
    For each key in a batch, ``assess`` recomputes the report rows, or returns none to delete them.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if includes_batch(state.table, batch_id):
            return
        incoming = materialize(batch, report.spark)
        existing = materialize(state.of(incoming))
        retained = materialize(prune(incoming.unionByName(existing)))
        report.merge(assess(retained), deletes=incoming.select(*report.key).distinct())
        state.update(
            retained.join(existing, state.key, "left_anti"),
            gone=existing.join(retained, state.key, "left_anti"),
            marks=batch_metadata(batch_id),
        )

    return run_stream(events, process_batch, report, every_seconds)
