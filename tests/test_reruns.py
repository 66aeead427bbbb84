"""Tests that jobs persist the same tables after an interruption, a failure or a rerun."""

from datetime import date
from pathlib import Path

import pytest

from payops.defaults import STUDY_MIDPOINT
from payops.plans.clients.backfill import (
    COMPLETED_DAYS_TABLE,
    REPORT_TABLE,
    client_daily_backfill,
)
from payops.plans.clients.restatement import (
    DAILY_PAYINS_TABLE,
    client_daily_restatement,
)
from payops.plans.marts.totals import PAYER_TOTALS_TABLE, payer_totals_incremental
from payops.plans.orders.change_log import invoice_change_merge
from payops.plans.quality import documents, orders
from payops.sources.stored import StoredTable
from tests.compare import assert_matches_definition, query, values
from tests.faults import crash_before_commit
from tests.tables import add_file, change, invoice, ticket


def _list_parquet_files(output, table_name):
    return set(Path(output, table_name).rglob("*.parquet"))


def test_backfill_resumes_after_partial_run(spark, awkward, output):
    client_daily_backfill(spark, awkward, end=STUDY_MIDPOINT, output=output)
    daily_df = client_daily_backfill(spark, awkward, output=output)
    assert_matches_definition(daily_df, awkward, "resumed_backfill")


def test_backfill_rewrites_only_uncommitted_days_after_crash(spark, awkward, output):
    client_daily_backfill(spark, awkward, end=STUDY_MIDPOINT, output=output)
    committed_files = _list_parquet_files(output, REPORT_TABLE)
    with crash_before_commit(COMPLETED_DAYS_TABLE):
        client_daily_backfill(spark, awkward, output=output)
    files_after_crash = _list_parquet_files(output, REPORT_TABLE)
    daily_df = client_daily_backfill(spark, awkward, output=output)
    assert_matches_definition(daily_df, awkward, "resumed_backfill")
    assert (
        files_after_crash
        > committed_files
        == files_after_crash & _list_parquet_files(output, REPORT_TABLE)
    )


def test_payer_totals_count_each_batch_exactly_once(spark, awkward, output):
    cutoff = date(2025, 9, 3)
    payer_totals_incremental(spark, awkward, before=cutoff, output=output)
    with crash_before_commit(PAYER_TOTALS_TABLE):
        payer_totals_incremental(spark, awkward, since=cutoff, output=output)
    payer_totals_incremental(spark, awkward, since=cutoff, output=output)
    with pytest.raises(ValueError, match="already counted"):
        payer_totals_incremental(spark, awkward, since=date(2025, 9, 1), output=output)
    totals_df = payer_totals_incremental(spark, awkward, since=cutoff, output=output)
    assert_matches_definition(totals_df, awkward, "payer_totals_incremental")


def test_payer_totals_resume_after_open_ended_batch(spark, tables, output):
    source = tables(invoice=[invoice(1, created_at="2025-09-17 10:00:00.000001")])

    def load_batch(*date_range):
        totals_df = payer_totals_incremental(spark, source, *date_range, output=output)
        return values(totals_df, "total_orders")

    assert load_batch() == load_batch() == [1]
    add_file(source, "invoice", [invoice(2, created_at="2025-09-17 10:00:00.000002")])
    assert load_batch() == [2]
    add_file(
        source,
        "invoice",
        [invoice(n, created_at=f"2025-09-{n} 11:00") for n in (17, 23, 24)],
    )
    week = date(2025, 9, 17), date(2025, 9, 24)
    assert load_batch(*week) == load_batch(*week) == [4]
    assert load_batch() == [5]


def test_restatement_aggregates_only_days_affected_by_change_log(spark, tables, output):
    first_update = change(1, "U", 1, created_at="2025-09-02")
    source = tables(invoice=[invoice(1)], invoice_change=[first_update])
    client_daily_restatement(spark, source, output)
    add_file(source, "invoice", [invoice(2, created_at="2025-09-05")])
    add_file(source, "invoice_change", [change(2, "U", 1, created_at="2025-09-03")])
    restated = values(
        client_daily_restatement(spark, source, output), "created_day", "new_orders"
    )
    assert restated == [(date(2025, 9, 2), 0), (date(2025, 9, 3), 1)]


def test_change_log_merge_is_idempotent(spark, awkward, output):
    invoice_change_merge(spark, awkward, output)
    assert_matches_definition(
        invoice_change_merge(spark, awkward, output), awkward, "invoice_change_merge"
    )


def test_restatement_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tables, output
):
    source = tables(
        invoice=[invoice(day, created_at=f"2025-09-0{day}") for day in (1, 2, 3)]
    )
    assert client_daily_restatement(spark, source, output).collect() == []
    original_files = _list_parquet_files(output, DAILY_PAYINS_TABLE)
    changes = [
        change(1, "D", 2),
        change(2, "U", 3, created_at="2025-09-03", amount="7"),
    ]
    add_file(source, "invoice_change", changes)

    restated_df = client_daily_restatement(spark, source, output)
    assert values(restated_df, "new_orders", "old_amount", "new_amount") == [
        (0, 10, 0),
        (1, 10, 7),
    ]
    unchanged_files = original_files & _list_parquet_files(output, DAILY_PAYINS_TABLE)
    assert [file.parent.name for file in unchanged_files] == ["created_day=2025-09-01"]
    assert values(spark.read.parquet(f"{output}/{DAILY_PAYINS_TABLE}"), "amount") == [
        7,
        10,
    ]
    assert client_daily_restatement(spark, source, output).collect() == []


def test_union_of_accepted_and_quarantined_orders_equals_input(spark, awkward, output):
    orders.order_quarantine(spark, awkward, output)
    accepted, quarantined = (
        values(StoredTable(spark, output, name).read(), "order_type", "order_id")
        for name in (orders.ACCEPTED_TABLE, orders.QUARANTINE)
    )
    all_orders_sql = (
        "SELECT 'payin', id FROM invoice UNION ALL SELECT 'payout', id FROM withdraw"
    )
    assert accepted and quarantined
    assert sorted(accepted + quarantined) == sorted(query(awkward, all_orders_sql))


def test_quarantined_tickets_preserve_raw_json(spark, tables, output):
    # The last JSON document is intentionally truncated.
    rows = [
        ticket(1, 7),
        ticket(2, "0"),
        ticket(3, "#7"),
        ticket(4, 7, ticket_info='{"orderID'),
    ]
    documents.ticket_fields_parse(spark, tables(ticket=rows * 2), output)
    typed_df = StoredTable(spark, output, documents.TYPED_TICKETS_TABLE).read()
    quarantine_df = StoredTable(spark, output, documents.QUARANTINE_TABLE).read()
    assert values(typed_df, "ticket_id", "parse_state") == [(1, "ok"), (2, "no_order")]
    expected = [(row["id"], row["ticket_info"]) for row in rows[2:]]
    assert values(quarantine_df, "ticket_id", "ticket_info") == expected
