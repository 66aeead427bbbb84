"""Tests for the payer jobs, using small inputs with hand-computed expected results."""

from unittest.mock import Mock

from payops.operators.skew import summary_join
from payops.plans.payers.attempts import (
    double_submitted_invoices,
    payer_attempt_velocity,
    payer_retry_sessions,
)
from payops.plans.payers.erasure import dormant_payer_erasure
from payops.plans.payers.loyalty import (
    first_time_payer_conversion,
    payer_cohort_retention,
)
from payops.plans.payers.money import (
    payer_net_flow,
    payer_running_balance,
    payout_last_payin,
)
from payops.plans.payers.value import payer_value_tiers
from payops.sources.tables import ExtractedTables
from tests.compare import rows_scanned, values
from tests.tables import invoice, withdraw


def _make_attempts(*times_and_statuses):
    """Build invoices dated 2025-09-10 from (time, status) pairs, with IDs starting at 1."""
    return [
        invoice(n, created_at=f"2025-09-10 {time}", status_id=status)
        for n, (time, status) in enumerate(times_and_statuses, 1)
    ]


def test_detects_double_submission_within_five_seconds_of_previous_invoice(report):
    payins = _make_attempts(
        ("12:00", 2), ("12:00", 2), ("12:00:05", None), ("12:00:10.000001", 2)
    )
    payins.append(invoice(5, amount="11"))
    columns = "order_id previous_id gap_seconds paid_twice"
    actual = report(double_submitted_invoices, columns, invoice=payins)
    assert actual == [(2, 1, 0, True), (3, 2, 5, False)]


def test_session_continues_after_exact_thirty_minute_gap_and_after_success(report):
    payins = _make_attempts(
        ("10:00", 5), ("10:30", 2), ("10:30", 2), ("11:00:00.000001", 5)
    )
    actual = report(
        payer_retry_sessions, "attempts successes tries_to_success", invoice=payins
    )
    assert actual == [(1, 0, None), (3, 2, 2)]


def test_velocity_includes_ties_and_excludes_window_start(report):
    payins = _make_attempts(
        ("10:00", 5), ("10:00:00.000001", 1), ("10:10", 3), ("10:10", None)
    )
    payins.append(invoice(5, client_id=2, created_at="2025-09-11 10:00"))
    columns = "order_id attempts_10m attempts_24h failures_24h"
    actual = report(payer_attempt_velocity, columns, invoice=payins)
    assert actual == [
        (1, 1, 1, 1),
        (2, 2, 2, 1),
        (3, 3, 4, 2),
        (4, 3, 4, 2),
        (5, 1, 4, 1),
    ]


def test_attempts_tied_with_first_success_count_as_first_time_traffic(report):
    payins = _make_attempts(("10:00", 5), ("11:00", 2), ("11:00", 5), ("11:01", 2))
    payins.append(invoice(5, client_id=2))
    columns = "client_id traffic invoices successes"
    actual = report(first_time_payer_conversion, columns, invoice=payins)
    assert actual == [
        (1, "first_time", 3, 1),
        (1, "returning", 1, 1),
        (2, "first_time", 1, 1),
    ]


def test_cohorts_extend_to_latest_month_across_all_clients(report):
    payments = [
        ("ann", 1, 6),
        ("bob", 1, 6),
        ("ann", 1, 8),
        ("ann", 1, 8),
        ("ann", 2, 9),
    ]
    payins = [
        invoice(n, payer_id=payer, client_id=client, created_at=f"2025-0{month}-15")
        for n, (payer, client, month) in enumerate(payments)
    ]
    actual = report(
        payer_cohort_retention, "client_id months_since retention", invoice=payins
    )
    assert actual == [(1, 0, 1), (1, 1, 0), (1, 2, 0.5), (1, 3, 0), (2, 0, 1)]


def test_flow_type_depends_on_order_counts_not_amounts(report):
    actual = report(
        payer_net_flow,
        "payer_id net_amount flow",
        invoice=[invoice(1, payer_id="42", amount=None), invoice(2, amount="-3")],
        withdraw=[withdraw(1, 42), withdraw(2, status_id=2), withdraw(3, "Ann")],
    )
    assert actual == [
        ("42", -10, "both"),
        ("Ann", -10, "payout_only"),
        ("ann", -3, "payin_only"),
    ]


def test_running_balance_sorts_payins_before_payouts_at_same_timestamp(report):
    actual = report(
        payer_running_balance,
        "position order_id balance",
        invoice=[invoice(6), invoice(5, amount="1"), invoice(7, amount=None)],
        withdraw=[withdraw(1, amount="4"), withdraw(2, created_at="2025-09-01")],
    )
    assert actual == [(1, 2, -10), (2, 5, -9), (3, 6, 1), (4, 1, -3)]


def test_payout_asof_join_picks_latest_paid_invoice_with_highest_id(report):
    days = ["2025-09-09", "2025-09-10 12:00", "2025-09-11 12:00"]
    payouts = [withdraw(n, created_at=day, status_id=5) for n, day in enumerate(days)]
    payins = _make_attempts(("12:00", 2), ("12:00", 2), ("13:00", 5))
    columns = "payout_id payin_id gap_seconds"
    actual = report(payout_last_payin, columns, invoice=payins, withdraw=payouts)
    assert actual == [(0, None, None), (1, 2, 0), (2, 2, 86_400)]


def test_value_scores_count_only_strictly_lower_ranked_payers(report):
    payments = [
        ("a", 15, "1"),
        ("a", 1, "1"),
        ("b", 15, "9"),
        ("c", 5, None),
        ("c", 16, "99"),
    ]
    payins = [
        invoice(n, payer_id=payer, amount=amount, created_at=f"2025-09-{day:02}")
        for n, (payer, day, amount) in enumerate(payments)
    ]
    columns = "payer_id days_since_last recency_score frequency_score amount_score"
    actual = report(payer_value_tiers, columns, invoice=payins)
    assert actual == [("a", 0, 2, 4, 2), ("b", 0, 2, 1, 4), ("c", 10, 1, 1, 1)]


def test_erasure_preserves_other_data_and_is_idempotent(spark, tables, output):
    info = '"payerInfo": {"userID": "", "wallet": "}"}'
    extra = f'{{"payerInfo": 1, "method": 1.50, {info}, "x": {{{info}}}}}'
    times = {"": "2025-03-14 23:59:59.999999", "on time": "2025-03-15", "undated": None}
    times |= {"ann": "2025-01-01", None: "2025-01-01"}
    source = tables(
        invoice=[
            invoice(n, payer_id=payer, created_at=times[payer])
            for n, payer in enumerate(times)
        ],
        withdraw=[withdraw(7, extra=extra, created_at=None), withdraw(8, wallet="w")],
    )
    orders_df = dormant_payer_erasure(spark, source, output=output)
    assert values(orders_df.filter("erased"), "order_id", "method") == [
        (0, None),
        (7, "1.50"),
    ]
    assert values(orders_df, "payer_id") == [
        None,
        None,
        None,
        "ann",
        "ann",
        "on time",
        "undated",
    ]

    extracts = ExtractedTables(spark, output)
    extras = values(extracts.read("withdraw"), "id", "extra")
    assert extras[0] == (7, f'{{"method": 1.50, "x": {{{info}}}}}')
    rerun_df = dormant_payer_erasure(spark, extracts, output=output)
    assert values(rerun_df, *rerun_df.columns[:-1]) == values(
        orders_df, *orders_df.columns[:-1]
    )
    assert values(extracts.read("withdraw"), "id", "extra") == extras


def test_erasure_candidate_lookup_does_not_rescan_recent_orders(
    spark, tables, monkeypatch
):
    join_spy = Mock(wraps=summary_join)
    monkeypatch.setattr("payops.plans.payers.erasure.summary_join", join_spy)
    payins = [invoice(n) for n in range(100)]
    payins[30] = invoice(30, payer_id="gone", created_at="2025-01-01")
    payins[60] = invoice(60, payer_id="gone", created_at=None)
    source = tables(invoice=payins, withdraw=[withdraw(30, created_at="2025-01-01")])
    assert values(
        dormant_payer_erasure(spark, source).filter("erased"), "order_id"
    ) == [30, 60]
    candidates_df = join_spy.call_args.args[0]
    assert len(candidates_df.collect()) == rows_scanned(candidates_df) == 3


def test_erasure_joins_on_order_id_with_null_and_duplicate_ids(report):
    dormant = {"payer_id": "gone", "created_at": "2025-01-01"}
    payins = [
        invoice(None, **dormant),
        invoice(1, **dormant),
        invoice(1),
        invoice(2),
        invoice(2),
    ]
    actual = report(
        dormant_payer_erasure,
        "order_id payer_id erased",
        invoice=payins,
        withdraw=[withdraw(3, extra=None, created_at="2025-01-01")],
    )
    duplicates = [(1, None, True)] * 2 + [(2, "ann", False)] * 2
    assert actual == [(None, "gone", False), *duplicates, (3, None, False)]
