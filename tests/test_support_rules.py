"""Tests for the support, failure and fraud jobs, using small inputs with hand-computed results."""

from payops.plans.failures.causes import client_top_failure_causes, error_code_coverage
from payops.plans.failures.recovery import failure_recovery_rates
from payops.plans.fraud.receipts import repeat_receipt_offenders
from payops.plans.fraud.wallets import forged_receipt_exposure, linked_payer_groups
from payops.plans.support.agents import support_agent_outcomes
from payops.plans.support.appeals import (
    appeal_resolution_times,
    decline_reason_shares,
    latest_appeal_per_order,
)
from payops.plans.support.delays import dispute_delay_percentiles
from payops.plans.support.tickets import closed_ticket_outcomes, failed_order_causes
from tests.tables import FORGED_REASON_ID, appeal, invoice, ticket, withdraw

SUMMER = {"created_at": "2025-08-31"}
BLOCKED = {"status_id": 5, "error_code": 101}
PAYER_WALLET_PAIRS = [
    ("a", "x"),
    ("b", "x"),
    ("b", "y"),
    ("c", "y"),
    ("d", "a"),
    ("d", ""),
    ("c", ""),
]


def test_latest_appeal_prefers_last_decided_or_undated_or_highest_id(report):
    backdated = [appeal(1, 1, 9), appeal(2, 1, updated_at="2025-01-01")]
    undated = [appeal(3, 2, 99, created_at=None), appeal(4, 2)]
    appeals = [*backdated, *undated, appeal(6, 3), appeal(5, 3, 9), appeal(7, None)]
    actual = report(
        latest_appeal_per_order, "order_id appeal_id reason appeals", appeal=appeals
    )
    assert actual == [(1, 1, "other", 2), (2, 3, None, 2), (3, 6, None, 2)]


def test_closed_tickets_preserve_raw_strings_and_duplicates_with_midnight_cutoff(
    report,
):
    tickets = [
        *[ticket(1, 7, reason="", **SUMMER)] * 2,
        ticket(2, "07", **SUMMER),
        ticket(3, 7, ticket_info='{"orderID":1e3,"clientID":2E2}', **SUMMER),
        ticket(4, 7, created_at="2025-08-31 00:00:01"),
        ticket(5, 7, assigned_to=0, **SUMMER),
        ticket(6, 7, ticket_info='{"orderID":7,"clientID":"0"}', **SUMMER),
    ]
    columns = "ticket_id client_id failed_flg order_id failed_cause"
    actual = report(
        closed_ticket_outcomes, columns, ticket=tickets, invoice=[invoice(7, **BLOCKED)]
    )
    assert actual == [
        *[(1, "1", "reject", "7", "Blocked")] * 2,
        (2, "1", "success", "07", None),
        (3, "2E2", "success", "1e3", None),
    ]


def test_failed_orders_require_error_code_and_are_deduplicated(report):
    payins = [
        invoice(1, **BLOCKED),
        invoice(2, error_code=101),
        invoice(3, status_id=5),
    ]
    tickets = [
        ticket(n, order_id, **SUMMER) for n, order_id in enumerate(["01", " 1", 2, 3])
    ]
    actual = report(
        failed_order_causes, "order_id failed_cause", invoice=payins, ticket=tickets
    )
    assert actual == [(1, "Blocked")]


def test_decline_reason_shares_are_computed_per_order_type(report):
    actual = report(
        decline_reason_shares,
        "order_type decline_reason_id reason share",
        invoice=[invoice(1), invoice(2), invoice(3), invoice(4, client_id=None)],
        withdraw=[withdraw(1)],
        appeal=[appeal(1, 1, 3), appeal(2, 1, 9), appeal(3, 2), appeal(4, 4)],
    )
    assert actual == [
        ("payin", None, None, 0.5),
        ("payin", 9, "other", 0.5),
        ("payout", 9, "other", 1),
    ]


def test_resolution_percentiles_are_not_interpolated(report):
    times = ["14:00", "14:00:01.5", "14:00:02.5", "14:00:08", "13:59"]
    appeals = [
        appeal(n, 1, updated_at=f"2025-09-10 {time}") for n, time in enumerate(times)
    ]
    columns = "appeals decided mean_seconds p50_seconds p90_seconds"
    actual = report(
        appeal_resolution_times, columns, appeal=[*appeals, appeal(9, 1, 3)]
    )
    assert actual == [(1, 0, None, None, None), (5, 4, 3, 1.5, 8)]


def test_dispute_of_earlier_order_with_same_id_does_not_mask_later_dispute(report):
    actual = report(
        dispute_delay_percentiles,
        "order_type disputed p50_seconds",
        invoice=[invoice(1), invoice(2, created_at="2025-09-11")],
        withdraw=[withdraw(1, created_at="2025-09-10 13:30")],
        ticket=[ticket(1, 1), ticket(2, 2)],
        appeal=[appeal(1, 1)],
    )
    assert actual == [("payin", 1, 3600), ("payout", 1, 1800)]


def test_agent_is_compared_with_other_agents_in_same_month(report):
    tickets = [
        ticket(1, 1, 3),
        ticket(1, 1, 3),
        ticket(2, "01"),
        ticket(3, "0", 0, assigned_to=8),
    ]
    tickets += [ticket(4, 1, assigned_to=9, **SUMMER), ticket(5, 1, status_id=3)]
    columns = "assigned_to tickets orders reject_rate others_reject_rate"
    actual = report(support_agent_outcomes, columns, ticket=tickets)
    assert actual == [(7, 2, 1, 0.5, 1), (8, 1, 0, 1, 0.5), (9, 1, 1, 0, None)]


def test_error_codes_are_classified_as_mapped_unused_or_unmapped(report):
    payins = [
        invoice(n, status_id=4, error_code=code)
        for n, code in enumerate([101, 2009, 0])
    ]
    columns = "error_code label rules invoices coverage"
    assert report(
        error_code_coverage, columns, invoice=[*payins, invoice(9, error_code=102)]
    ) == [
        (101, "Blocked", 2, 1, "mapped"),
        (102, "Blocked", 1, 0, "unused"),
        (103, "No funds", 1, 0, "unused"),
        (104, "Never seen", 1, 0, "unused"),
        (2009, None, 0, 1, "unmapped"),
    ]


def test_top_causes_break_ties_by_label_and_compute_share_over_all_causes(report):
    rules = [(code, code, label) for code, label in enumerate("zzzedcba", 1)]
    payins = [invoice(code, status_id=5, error_code=code) for code in range(1, 10)]
    columns = "position failed_cause share"
    actual = report(
        client_top_failure_causes, columns, invoice=payins, error_code_list=rules
    )
    assert actual == [
        (1, "z", 3 / 8),
        *((n, cause, 1 / 8) for n, cause in enumerate("abcd", 2)),
    ]


def test_recovery_is_strictly_after_failure_and_within_one_hour(report):
    times = ["10:59:59.9", "11:00", "11:59", "12:00"]
    failures = [
        invoice(n, status_id=3, created_at=f"2025-09-10 {t}")
        for n, t in enumerate(times)
    ]
    payins = [
        *failures,
        invoice(8),
        invoice(9, client_id=2, created_at="2025-09-10 12:01"),
    ]
    columns = "failures recovered mean_wait_seconds"
    assert report(failure_recovery_rates, columns, invoice=payins) == [(4, 2, 1830)]


def test_repeat_offender_requires_two_invoices_with_bad_receipt_as_latest_verdict(
    report,
):
    payins = [invoice(n, payer_id="ann" if n < 5 else "bob") for n in range(1, 8)]
    verdicts = [
        (1, FORGED_REASON_ID),
        (2, 8),
        (3, None),
        (5, 8),
        (6, 10),
        (7, 8),
        (7, None),
    ]
    appeals = [appeal(n, *verdict) for n, verdict in enumerate(verdicts)]
    columns = "payer_id forged reused appealed invoices clients"
    actual = report(repeat_receipt_offenders, columns, invoice=payins, appeal=appeals)
    assert actual == [("ann", 1, 1, 3, 4, 1)]


def test_wallets_link_payers_transitively_without_colliding_with_payer_ids(report):
    payouts = [withdraw(n, *pair) for n, pair in enumerate(PAYER_WALLET_PAIRS * 2)]
    columns = "payer_id group_id group_payers group_wallets"
    actual = report(linked_payer_groups, columns, withdraw=payouts)
    assert actual == [*((payer, "a", 3, 2) for payer in "abc"), ("d", "d", 1, 1)]


def test_exposure_picks_nearest_forger_and_breaks_ties_by_lowest_id(report):
    actual = report(
        forged_receipt_exposure,
        "payer_id hops nearest_source",
        invoice=[invoice(n, payer_id=payer) for n, payer in enumerate("caz")],
        appeal=[appeal(n, n, FORGED_REASON_ID) for n in range(3)],
        withdraw=[
            withdraw(n, *pair)
            for n, pair in enumerate([*PAYER_WALLET_PAIRS, "bw", "ew"])
        ],
    )
    assert actual == [
        ("a", 0, "a"),
        ("b", 1, "a"),
        ("c", 0, "c"),
        ("e", 2, "a"),
        ("z", 0, "z"),
    ]
