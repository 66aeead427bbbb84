"""Test the client and engine jobs on small inputs with hand-calculated expected results."""

from decimal import Decimal
from math import inf

import pytest

from payops.plans.clients.conversion import (
    amount_band_conversion,
    client_conversion_funnel,
    client_rolling_conversion,
    issuing_outage_days,
)
from payops.plans.clients.daily_report import payout_success_gap
from payops.plans.clients.engines import (
    engine_weekly_scorecard,
    payout_engine_handovers,
)
from payops.plans.clients.overlap import client_payer_overlap
from payops.plans.clients.settlement import client_daily_settlement
from payops.plans.clients.turnover import client_turnover_bridge
from tests.tables import appeal, invoice, withdraw


def test_funnel_distinguishes_null_client_from_subtotal(report):
    payins = [
        invoice(1, engine_id=None),
        invoice(2, client_id=None, engine_id=None, status_id=5),
    ]
    columns = "level client_id orders payers conversion_payment"
    assert report(client_conversion_funnel, columns, invoice=payins) == [
        ("client", None, 1, 1, None),
        ("client", 1, 1, 1, inf),
        ("month", None, 1, 1, None),
        ("month", 1, 1, 1, inf),
        ("type", None, 2, 1, inf),
    ]


def test_rolling_7_day_window_includes_days_without_invoices(report):
    payins = [
        invoice(1, created_at="2025-09-01"),
        invoice(2, status_id=5, created_at="2025-09-09"),
    ]
    columns = "created_day success_rate_7d previous_rate_7d"
    actual = report(client_rolling_conversion, columns, invoice=payins)
    assert [row[1:] for row in actual] == [*[(1, None)] * 7, (None, 1), (0, 1)]


def test_outage_detection_requires_baseline_within_28_days(report):
    daily_counts = [(1, "2025-08-13", 18, 2), (2, "2025-08-12", 18, 2)]
    daily_counts += [(client, "2025-09-10", 4, 5) for client in (1, 2)]
    payins = [
        {"client_id": client, "created_at": day, "engine_id": engine}
        for client, day, issued, unissued in daily_counts
        for engine in [1] * issued + [None] * unissued
    ]
    payins = [invoice(n, **fields) for n, fields in enumerate(payins)]
    actual = report(
        issuing_outage_days, "client_id baseline_rate z_score", invoice=payins
    )
    assert actual == [(1, 0.1, pytest.approx((5 / 9 - 0.1) / 0.1))]


def test_amount_bands_begin_exactly_at_powers_of_ten(report):
    amounts = ["0.01", "100", "999.99", "1000", "0", "-5", None]
    payins = [invoice(n, amount=amount) for n, amount in enumerate(amounts)]
    appeals = [appeal(1, 1), appeal(2, 1)]
    columns = "band_floor orders appealed"
    actual = report(amount_band_conversion, columns, invoice=payins, appeal=appeals)
    assert actual == [(Decimal("0.01"), 1, 0), (100, 2, 1), (1000, 1, 0)]


def test_engines_with_equal_rates_share_weekly_rank(report):
    payins = [
        invoice(1),
        invoice(2),
        invoice(3, engine_id=2),
        invoice(4, engine_id=3, status_id=1),
    ]
    payins.append(invoice(5, engine_id=4, status_id=5, created_at="2025-09-07 23:59"))
    appeals = [appeal(1, 1), appeal(2, 1)]
    columns = "engine_id appealed traffic_share success_rank"
    actual = report(engine_weekly_scorecard, columns, invoice=payins, appeal=appeals)
    assert actual == [(1, 1, 0.5, 1), (2, 0, 0.25, 1), (3, 0, 0.25, 3), (4, 0, 1, 1)]


def test_handovers_skip_nulls_and_count_distinct_payouts(report):
    payouts = [withdraw(1, engine_ids=[None, 1, 1, None, 1]), withdraw(2, status_id=5)]
    payouts.append(withdraw(3, engine_ids=[]))
    columns = "next_engine_id tries first_tries payouts successful_payouts share"
    actual = report(payout_engine_handovers, columns, withdraw=payouts)
    assert actual == [(None, 2, 1, 2, 1, 0.5), (1, 2, 1, 1, 1, 0.5)]


def test_overlap_counts_payers_with_successful_payins_at_both_clients(report):
    client_payers = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "B"), (1, ""), (3, "")]
    payins = [
        invoice(n, client_id=client, payer_id=payer)
        for n, (client, payer) in enumerate(client_payers)
    ]
    payins.append(invoice(9, client_id=3, payer_id="a", status_id=5))
    columns = "client_a client_b shared_payers jaccard"
    assert report(client_payer_overlap, columns, invoice=payins) == [(1, 2, 1, 1 / 3)]


def test_only_successful_orders_affect_client_balance(report):
    actual = report(
        client_daily_settlement,
        "paid_in paid_out balance",
        invoice=[invoice(1, created_at="2025-09-01"), invoice(2, status_id=4)],
        withdraw=[withdraw(1, amount="25"), withdraw(2, status_id=2)],
    )
    assert actual == [(0, 25, -15), (10, 0, 10)]


def test_success_gap_compares_processing_and_paid_payouts(report):
    status_amounts = [(2, "3"), (4, "10"), (4, None), (5, "99")]
    payouts = [
        withdraw(n, status_id=status, amount=amount, created_at="2025-07-01")
        for n, (status, amount) in enumerate(status_amounts)
    ]
    columns = "reported_successes paid_payouts understated_by"
    assert report(payout_success_gap, columns, withdraw=payouts) == [(1, 2, 7)]


def test_turnover_bridge_tracks_retained_churned_and_reactivated_payers(report):
    payments = [
        ("ann", 1, "10"),
        ("ann", 2, "4"),
        (None, 1, "7"),
        (None, 4, "2"),
        ("bob", 2, None),
    ]
    payins = [
        invoice(n, payer_id=payer, amount=amount, created_at=f"2025-0{month}-28")
        for n, (payer, month, amount) in enumerate(payments)
    ]
    payins.append(invoice(9, client_id=2, created_at="2025-05-01"))
    columns = (
        "client_id month previous_amount new_amount returned_amount continuing_change"
    )
    actual = report(
        client_turnover_bridge, f"{columns} lost_amount amount", invoice=payins
    )
    assert [(client, month.month, *amounts) for client, month, *amounts in actual] == [
        (1, 1, 0, 17, 0, 0, 0, 17),
        (1, 2, 17, 0, 0, -6, 7, 4),
        (1, 3, 4, 0, 0, 0, 4, 0),
        (1, 4, 0, 0, 2, 0, 0, 2),
        (1, 5, 2, 0, 0, 0, 2, 0),
        (2, 5, 0, 10, 0, 0, 0, 10),
    ]
