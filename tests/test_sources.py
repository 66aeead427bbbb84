"""Tests that source tables are read correctly and without unnecessary scans."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from payops.plans.failures.causes import invoice_failure_causes
from payops.plans.orders.requests import requested_weekly_totals
from payops.plans.payers.attempts import payer_retry_sessions
from payops.plans.payers.value import top_payers_by_amount
from payops.plans.quality.orders import order_quarantine
from payops.plans.support.appeals import appeal_resolution_times
from payops.plans.support.tickets import rejected_ticket_causes
from payops.sources.schemas import SchemaError
from tests.compare import physical_plan, values
from tests.tables import invoice

LAST_THIRTY_DAYS_FILTER = r"PartitionFilters: .*created_day#\d+ >= 2025-08-16"


@pytest.fixture
def nothing_looks_small(spark, monkeypatch):
    """Simulate large tables, so only a lookup table's size check can trigger a broadcast."""
    monkeypatch.setattr("payops.records.orders.MAX_BROADCAST_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _find_order_id_shuffles(plan):
    return re.findall(r"Input .*\nArguments: hashpartitioning\(order_id", plan)


def test_ticket_filter_is_pushed_down_and_json_is_parsed_once(spark, sample):
    plan = physical_plan(rejected_ticket_causes(spark, sample))
    assert re.search(r"PushedFilters: .*EqualTo\(status_id,4\)", plan)
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("job", [payer_retry_sessions, appeal_resolution_times])
def test_chained_windows_over_hot_key_do_not_rescan_source(
    spark, awkward, small_slices, job
):
    assert not any(str(awkward) in file for file in job(spark, awkward).inputFiles())


def test_requested_payers_are_filtered_before_aggregation(spark, awkward):
    plan_tree = physical_plan(requested_weekly_totals(spark, awkward)).split("\n\n")[0]
    assert "Aggregate" not in plan_tree[plan_tree.index("LeftSemi") :]


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    assert "row_number(), 10, Partial" in physical_plan(
        top_payers_by_amount(spark, sample)
    )


def test_lookup_table_is_broadcast_only_if_small(
    spark, sample, nothing_looks_small, monkeypatch
):
    assert "BroadcastHashJoin" in physical_plan(invoice_failure_causes(spark, sample))
    monkeypatch.setattr("payops.sources.tables.MAX_BROADCAST_FILE_BYTES", 100)
    assert "Broadcast" not in physical_plan(invoice_failure_causes(spark, sample))


def test_schema_mismatch_fails_validation_before_writing(spark, tables, tmp_path):
    source = tables(invoice=[invoice(1)])
    pq.write_table(
        pa.table({"id": ["1"]}), source / "client.parquet" / "part-000.parquet"
    )
    with pytest.raises(SchemaError, match="id is string, not bigint; name is missing"):
        order_quarantine(spark, source, output=tmp_path / "unwritten")
    assert not (tmp_path / "unwritten").exists()
