"""Check that approximate aggregates and samples stay within tolerance of the exact results."""

from collections import Counter
from datetime import date
from math import sqrt

import pytest

from payops.definitions import build_definition_sql
from payops.plans.payers.estimates import (
    QUANTILES,
    approx_amount_quantiles,
    approx_heavy_payers,
    approx_monthly_payers,
    approx_rolling_payers,
)
from payops.plans.support.agents import ticket_audit_sample
from tests.compare import query, values
from tests.tables import add_file, invoice, ticket, write_tables

ORDERS_SQL = f"({build_definition_sql('named_orders')})"
TICKETS_SQL = f"({build_definition_sql('ticket_rows')})"


@pytest.fixture(params=["large_sample", "awkward"])
def folder(request):
    """Return either a dataset large enough to saturate the sketches or the edge-case dataset."""
    return request.getfixturevalue(request.param)


def _index_by_key(rows, num_key_columns):
    rows_by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _assert_counts_close(actual, expected):
    """Assert that counts match and estimates are within tolerance for each two-column key."""
    actual = _index_by_key(actual.collect(), 2)
    expected = _index_by_key(expected, 2)
    assert actual.keys() == expected.keys()
    for key, (count, *estimates) in actual.items():
        assert count == expected[key][0]
        assert estimates == pytest.approx(expected[key][1:], rel=0.05, abs=2)


def test_monthly_payers(spark, folder):
    exact_sql = f"""
        SELECT client_id, date_trunc('month', created_at)::DATE AS month,
               count(*), count(DISTINCT payer_id)
        FROM {ORDERS_SQL}
        WHERE payer_id IS NOT NULL AND client_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY CUBE (client_id, month)
    """
    _assert_counts_close(approx_monthly_payers(spark, folder), query(folder, exact_sql))


def test_rolling_payers(spark, folder):
    exact_sql = """
        SELECT currency_id, day + age::INT, sum(invoices) FILTER (age = 0),
               count(DISTINCT payer_id) FILTER (age < 7), count(DISTINCT payer_id)
        FROM (
            SELECT currency_id, created_at::DATE AS day, payer_id, count(*) AS invoices
            FROM invoice
            WHERE payer_id IS NOT NULL AND currency_id IS NOT NULL AND created_at IS NOT NULL
            GROUP BY ALL
        ), range(30) ages(age)
        GROUP BY ALL
        HAVING min(age) = 0
    """
    _assert_counts_close(approx_rolling_payers(spark, folder), query(folder, exact_sql))


def test_rolling_payers_reuses_stored_daily_sketches(spark, tables, output):
    source = tables(invoice=[invoice(1, payer_id="", created_at="2025-09-01")])
    approx_rolling_payers(spark, source, output=output)
    add_file(
        source,
        "invoice",
        [invoice(2), invoice(3, payer_id="late", created_at="2025-09-01")],
    )
    result_df = approx_rolling_payers(
        spark, source, since=date(2025, 9, 2), output=output
    )
    assert values(result_df, "payers_7d", "payers_30d") == [(1, 1), (1, 2)]


def test_rolling_payers_backfills_missing_daily_sketches(spark, tables, output):
    source = tables(invoice=[invoice(1, payer_id="early", created_at="2025-09-01")])
    since = date(2025, 9, 10)
    assert values(
        approx_rolling_payers(spark, source, since, output), "payers_30d"
    ) == [1]
    add_file(
        source,
        "invoice",
        [invoice(2), invoice(3, payer_id="gap", created_at="2025-09-05")],
    )
    assert values(
        approx_rolling_payers(spark, source, since, output), "payers_30d"
    ) == [1, 2, 3]


def test_amount_quantiles(spark, folder):
    exact_sql = f"""
        SELECT order_type, client_id, currency_id, list(amount)
        FROM {ORDERS_SQL}
        WHERE is_success AND client_id IS NOT NULL AND currency_id IS NOT NULL
          AND amount IS NOT NULL
        GROUP BY ALL
    """
    amounts_by_group = _index_by_key(query(folder, exact_sql), 3)
    actual = _index_by_key(approx_amount_quantiles(spark, folder).collect(), 3)
    assert actual.keys() == amounts_by_group.keys()
    for key, (amounts,) in amounts_by_group.items():
        assert actual[key][:3] == (len(amounts), min(amounts), max(amounts))
        for estimate, probability in zip(
            actual[key][3:], QUANTILES.values(), strict=True
        ):
            assert estimate in amounts
            assert sum(amount < estimate for amount in amounts) <= (
                probability + 0.005
            ) * len(amounts)
            assert sum(amount <= estimate for amount in amounts) >= (
                probability - 0.005
            ) * len(amounts)


def test_heavy_payers(spark, folder):
    exact_sql = """
        SELECT client_id, payer_id, sum(count(*)) OVER (PARTITION BY client_id), count(*)
        FROM invoice
        WHERE client_id IS NOT NULL AND payer_id IS NOT NULL
        GROUP BY client_id, payer_id
    """
    exact_counts = _index_by_key(query(folder, exact_sql), 2)
    actual = _index_by_key(approx_heavy_payers(spark, folder).collect(), 2)
    assert actual.keys() >= {
        key
        for key, (client_total, payer_total) in exact_counts.items()
        if payer_total >= 0.02 * client_total
    }
    for key, (client_invoices, estimate) in actual.items():
        client_total, payer_total = exact_counts[key]
        assert client_invoices == client_total
        assert payer_total >= 0.01 * client_total >= abs(estimate - payer_total)


def test_audit_sample_fills_each_stratum_uniformly(spark, folder):
    exact_sql = f"""
        SELECT assigned_to, if(is_rejected, 'reject', 'success'),
               list_sort(list(DISTINCT ticket_id))
        FROM {TICKETS_SQL}
        WHERE status_id = 4 AND assigned_to <> 0
        GROUP BY ALL
    """
    strata = {
        key: ids for key, (ids,) in _index_by_key(query(folder, exact_sql), 2).items()
    }
    sampled_tickets = _index_by_key(ticket_audit_sample(spark, folder).collect(), 1)
    sample_sizes = Counter(row[:2] for row in sampled_tickets.values())
    assert sample_sizes == {key: min(20, len(ids)) for key, ids in strata.items()}
    percentile_ranks = []
    for (ticket_id,), (agent, outcome, stratum_size, weight) in sampled_tickets.items():
        ids = strata[agent, outcome]
        assert (stratum_size, weight) == (
            len(ids),
            len(ids) / sample_sizes[agent, outcome],
        )
        percentile_ranks.append((ids.index(ticket_id) + 0.5) / stratum_size)
    assert sum(percentile_ranks) / len(percentile_ranks) == pytest.approx(
        0.5, abs=1.5 / sqrt(len(percentile_ranks))
    )


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, tmp_path):
    rows = [ticket(n, n) for n in range(100)]
    source = write_tables(tmp_path / "plain", ticket=rows)
    reordered_source = write_tables(tmp_path / "jumbled", ticket=rows[::-1] + rows[:50])
    sampled_ids = values(ticket_audit_sample(spark, source), "ticket_id")
    assert (
        values(ticket_audit_sample(spark, reordered_source), "ticket_id") == sampled_ids
    )
    assert (
        values(ticket_audit_sample(spark, source, seed=1), "ticket_id") != sampled_ids
    )
