"""Tests that streams match their SQL definitions regardless of batching, restarts and crashes."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from payops.definitions import build_definition_sql
from payops.jobs import get_all_jobs
from payops.sources.tables import ParquetTables
from payops.streaming.changes import stream_status_totals
from payops.streaming.failures import stream_failure_bursts, stream_failure_streaks
from payops.streaming.orders import stream_top_payers
from payops.streaming.state import StateTable
from tests.awkward import generate_edge_case_rows
from tests.compare import (
    assert_matches_definition,
    assert_matches_sql,
    rows_scanned,
    values,
)
from tests.faults import crash_before_commit
from tests.tables import add_file, change, invoice

# The last table each stream writes per batch. Crashing there leaves the batch partially committed.
LAST_WRITTEN_TABLES = {
    "stream_client_hourly_conversion": "client_hourly_conversion",
    "stream_top_payers": "payer_activity",
    "stream_latest_ticket": "latest_tickets",
    "stream_status_totals": "status_total_changes",
    "stream_ticket_invoice_match": "ticket_invoice_matches",
    "stream_failure_bursts": "failure_bursts",
    "stream_failure_streaks": "failure_streak_attempts",
    "stream_stuck_invoices": "stuck_invoice_changes",
}


@pytest.mark.parametrize("name", LAST_WRITTEN_TABLES)
def test_stream_resumes_after_stop_and_after_crash(spark, tables, output, name):
    stream = get_all_jobs()[name]
    rows_by_table = generate_edge_case_rows()
    # The status totals job streams only the change log and starts from a full invoice snapshot.
    snapshot = (
        {"invoice": rows_by_table.pop("invoice")}
        if stream is stream_status_totals
        else {}
    )
    folder = tables(
        **snapshot, **{table: rows[::3] for table, rows in rows_by_table.items()}
    )
    source = ParquetTables(spark, folder, files_per_batch=1)
    stream(spark, source, output=output)
    for table, rows in rows_by_table.items():
        add_file(folder, table, rows[1::3])
        add_file(folder, table, rows[2::3])
    with crash_before_commit(LAST_WRITTEN_TABLES[name]):
        stream(spark, source, output=output)
    assert (
        assert_matches_definition(stream(spark, source, output=output), folder, name)
        > 0
    )


def test_rerun_without_new_rows_is_noop(spark, tables, output):
    source = tables(invoice=[invoice(1)])
    initial_df = stream_top_payers(spark, source, output=output)
    assert (
        stream_top_payers(spark, source, output=output).inputFiles()
        == initial_df.inputFiles()
    )


def test_stream_with_trigger_interval_ingests_new_files_until_stopped(
    spark, tables, tmp_path
):
    source = tables(invoice=[invoice(1)])
    staged_file = add_file(
        tmp_path / "elsewhere", "invoice", [invoice(2, payer_id="bob")]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_top_payers, spark, source, every_seconds=1)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            staged_file.rename(source / "invoice.parquet" / "arrived.parquet")
            # The first call may return after a directory listing started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "payer_id") == ["ann", "bob"]


def test_late_success_clears_only_failures_at_or_before_its_event_time(
    spark, tables, output
):
    failures = [
        invoice(day, status_id=5, created_at=f"2025-09-0{day}") for day in range(1, 6)
    ]
    source = tables(invoice=failures)
    assert values(stream_failure_streaks(spark, source, output=output), "failures") == [
        5
    ]
    for day, streaks in [(2, [3]), (3, [])]:
        add_file(source, "invoice", [invoice(10 + day, created_at=f"2025-09-0{day}")])
        assert (
            values(stream_failure_streaks(spark, source, output=output), "failures")
            == streaks
        )


def test_adjacent_burst_windows_share_state_store_row(spark, tables, output):
    failures = [
        invoice(n, status_id=5, created_at=f"2025-09-10 12:{n:02d}") for n in range(60)
    ]
    alerts_df = stream_failure_bursts(spark, tables(invoice=failures), output=output)
    assert values(alerts_df, "failures") == [5] * 2 + [10] * 11
    state_df = spark.read.format("statestore").load(
        f"{output}/failure_bursts/checkpoint"
    )
    assert state_df.count() == 4


def test_bursts_count_boundary_timestamps_and_duplicates_but_omit_empty_windows(
    spark, tables
):
    # The second timestamp falls in the session time zone's DST gap.
    starts = [datetime(1969, 12, 31, 23, 35), datetime(2025, 3, 9, 2)]
    boundaries = [
        start + timedelta(minutes=5 * n) for start in starts for n in range(6)
    ]
    times = [
        *boundaries,
        *(ts - timedelta(microseconds=1) for ts in boundaries[::2]),
        None,
    ]
    failures = [
        invoice(
            n,
            payer_id=payer,
            status_id=3,
            engine_id=n % 2 or None,
            created_at=event_time,
        )
        for payer in ("ann", "ann", "", None)
        for n, event_time in enumerate(times)
    ]
    source = tables(invoice=failures)
    all_windows_sql = build_definition_sql("stream_failure_bursts").replace(
        ">= 5", ">= 0"
    )
    alerts_df = stream_failure_bursts(spark, source, min_failures=0)
    assert assert_matches_sql(alerts_df, source, all_windows_sql) == 32


def test_out_of_order_update_does_not_restore_deleted_invoice(spark, tables, output):
    source = tables(invoice=[invoice(1)], invoice_change=[change(2, "D", 1)])
    assert stream_status_totals(spark, source, output=output).collect() == []
    add_file(
        source, "invoice_change", [change(1, "U", 1), change(3, "I", 2, status_id=1)]
    )
    totals_df = stream_status_totals(spark, source, output=output)
    assert values(totals_df, "status_id", "invoices") == [(1, 1)]


def test_state_lookup_prunes_scan_and_keeps_hot_key_spread_across_partitions(
    spark, output
):
    id_col = F.col("id")
    payer_col = F.when(id_col % 3 == 0, -1).otherwise(id_col).alias("payer")
    history_df = spark.range(900_000, numPartitions=2).select(payer_col, id_col)
    state = StateTable(spark, output, "attempts", ["payer"], ["id"])
    state.update(history_df)
    state.update(history_df.filter(id_col == 1), gone=history_df.filter(id_col == 3))

    cold_key_df = state.of(history_df.filter(id_col == 7))
    assert cold_key_df.collect() == [(7, 7)]
    assert 0 < rows_scanned(cold_key_df) < 100_000
    hot_key_counts_df = (
        state.of(history_df.filter(id_col == 0)).groupBy(F.spark_partition_id()).count()
    )
    assert values(hot_key_counts_df, "count") == [149_999, 150_000]
