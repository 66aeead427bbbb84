"""Test the business rules of the daily client report and its CSV export."""

import csv
from pathlib import Path

from payops.plans.clients.daily_report import (
    EXPORT_NAME,
    client_daily_appeals_export,
    client_period_rollup,
)
from payops.records.appeals import REPORTED_REASONS
from payops.records.orders import PAYOUT_SUCCESS
from tests.compare import values
from tests.faults import FailingTables, raises_injected_fault
from tests.tables import FORGED_REASON_ID, appeal, invoice, withdraw

SEPTEMBER = ("2025-9-1", "2025-09-31")


def _read_export(output_dir):
    rows = []
    for csv_path in Path(output_dir, EXPORT_NAME).glob("*.csv"):
        with csv_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_export_uses_reason_text_as_headers_and_counts_latest_appeal(
    spark, tables, output
):
    appeals = [
        appeal(1, 1, FORGED_REASON_ID),
        appeal(2, 1, 8, updated_at="2025-09-10 13:00"),
    ]
    source = tables(
        invoice=[invoice(1, created_at="2025-09-30 23:59:59")], appeal=appeals
    )
    client_daily_appeals_export(spark, source, *SEPTEMBER, output=output)
    (row,) = _read_export(output)
    assert [int(row[reason]) for reason in REPORTED_REASONS] == [0, 1, 0, 0, 0, 0, 0, 0]
    assert (row["processing_date"], row["amount"]) == ("2025-09-30", "10.00")


def test_export_is_preserved_on_failure_and_overwritten_by_empty_run(
    spark, tables, output
):
    source = tables(invoice=[invoice(1)])
    client_daily_appeals_export(spark, source, *SEPTEMBER, output=output)
    failing_source = FailingTables(spark, source, "invoice")
    with raises_injected_fault():
        client_daily_appeals_export(spark, failing_source, *SEPTEMBER, output=output)
    assert len(_read_export(output)) == 1
    reversed_period_df = client_daily_appeals_export(
        spark, source, *SEPTEMBER[::-1], output=output
    )
    assert reversed_period_df.collect() == _read_export(output) == []


def test_paid_payouts_count_as_successful_only_when_configured(spark, tables):
    source = tables(withdraw=[withdraw(1)])
    metric_columns = ["orders_count_success", "amount_success"]
    assert values(
        client_daily_appeals_export(spark, source, *SEPTEMBER), *metric_columns
    ) == [(0, None)]
    assert values(client_period_rollup(spark, source, *SEPTEMBER), *metric_columns) == [
        (0, 0)
    ]
    corrected_df = client_period_rollup(
        spark, source, *SEPTEMBER, payout_success=PAYOUT_SUCCESS
    )
    assert values(corrected_df, *metric_columns) == [(1, 10)]
