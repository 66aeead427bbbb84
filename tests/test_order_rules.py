"""Tests for the order and data quality jobs, using small inputs with hand-computed results."""

from datetime import date, datetime

from payops.defaults import HISTORY_CLIENT
from payops.plans.orders.ageing import open_order_ageing
from payops.plans.orders.change_log import invoice_change_audit, invoice_status_history
from payops.plans.orders.history import requested_order_histories
from payops.plans.orders.requests import report_period_dates, requested_weekly_totals
from payops.plans.orders.unified import unified_orders
from payops.plans.quality.disputes import (
    dispute_order_matching,
    ticket_appeal_agreement,
    ticket_order_resolution,
)
from payops.plans.quality.documents import json_key_profile
from payops.plans.quality.payers import payer_id_variants
from tests.tables import appeal, change, invoice, ticket, withdraw


def test_unified_orders_keeps_null_names_and_payers_but_drops_unmatched_ids(report):
    payins = [
        invoice(1, client_id=4, status_id=None, engine_id=None),
        invoice(2, currency_id=99),
    ]
    payouts = [withdraw(1, 42, engine_ids=[]), withdraw(3, extra="{", status_id=2)]
    columns = (
        "order_type order_id payer_id client_name is_success banking_details_issued"
    )
    assert report(unified_orders, columns, invoice=payins, withdraw=payouts) == [
        ("payin", 1, "ann", None, None, 0),
        ("payout", 1, "42", HISTORY_CLIENT, True, 1),
        ("payout", 3, None, HISTORY_CLIENT, False, 1),
    ]


def test_user_entered_periods_are_corrected_or_flagged(report):
    periods = [
        ("2025-2-22", "2025-02-30"),
        ("2024-02-22", "2024-02-15 "),
        ("2025-03-02", "2025-03-01"),
        ("2025-13-01", None),
    ]
    requests = [(n, "ann", "Birch", *period) for n, period in enumerate(periods)]
    assert report(
        report_period_dates, "end_day period_state tiles", report_request=requests
    ) == [
        (None, "invalid", 0),
        (date(2024, 2, 29), "ok", 2),
        (date(2025, 2, 28), "ok", 1),
        (date(2025, 3, 1), "reversed", 0),
    ]


def test_weekly_windows_exclude_only_their_own_final_fractional_second(report):
    timestamps = [
        "2025-09-07 23:59:59",
        "2025-09-07 23:59:59.5",
        "2025-09-09",
        "2025-09-11",
    ]
    actual = report(
        requested_weekly_totals,
        "request_id window_end payins payouts success_orders",
        invoice=[
            invoice(n, client_id=3, created_at=timestamp)
            for n, timestamp in enumerate(timestamps)
        ],
        withdraw=[withdraw(1, status_id=2)],
        report_request=[
            (1, "ann", HISTORY_CLIENT, "2025-09-01", "2025-09-10"),
            (2, "ann", HISTORY_CLIENT, "2025-09-02", "2025-09-08"),
            (3, None, HISTORY_CLIENT, "2025-09-09", "2025-09-09"),
            (4, "ann", HISTORY_CLIENT, "2025-09-09", "2025-09-01"),
        ],
    )
    assert [(n, window_end.day, *counts) for n, window_end, *counts in actual] == [
        (1, 7, 1, 0, 1),
        (1, 10, 1, 1, 1),
        (2, 8, 2, 0, 2),
        (3, 9, 0, 0, 0),
    ]


def test_order_histories_deduplicate_requests_and_sort_null_dates_first(report):
    actual = report(
        requested_order_histories,
        "position order_type order_id",
        invoice=[invoice(1), invoice(2, created_at=None), invoice(3, payer_id="bob")],
        withdraw=[withdraw(1, created_at="2025-09-11")],
        report_request=[(n, "ann", HISTORY_CLIENT, None, None) for n in (1, 2)],
    )
    assert actual == [(1, "payin", 2), (2, "payout", 1), (3, "payin", 1)]


def test_open_order_ageing_uses_calendar_days(report):
    days = [
        "2025-09-16",
        "2025-09-15 23:59",
        "2025-09-14 23:59",
        "2025-09-13",
        "2025-09-12",
        None,
    ]
    payins = [invoice(n, status_id=1, created_at=day) for n, day in enumerate(days)]
    payouts = [withdraw(1), withdraw(2, status_id=6, created_at="2025-01-01")]
    columns = "order_type min_age_days orders"
    actual = report(open_order_ageing, columns, invoice=payins, withdraw=payouts)
    assert actual == [
        ("payin", 0, 1),
        ("payin", 1, 2),
        ("payin", 3, 1),
        ("payout", 90, 1),
    ]


def test_status_version_is_valid_until_status_changes(report):
    change_log = [
        change(1, "I", 7),
        change(2, "U", 7, amount="5"),
        change(3, "X", 7, status_id=1),
    ]
    change_log += [
        change(4, "U", 7, status_id=None),
        change(5, "D", 7, changed_at="2025-09-21"),
    ]
    columns = "version status_id deleted valid_to changes"
    assert report(
        invoice_status_history, columns, invoice_change=change_log[::-1] * 2
    ) == [
        (1, 2, False, datetime(2025, 9, 20), 2),
        (2, None, False, datetime(2025, 9, 21), 1),
        (3, None, True, None, 1),
    ]


def test_change_audit_compares_each_change_with_previous_state(report):
    change_log = [
        change(1, "I", 7),
        change(2, "U", 7, payer_id="ann ", fail_cause="", status_id=None),
        change(3, "X", 7),
        *(change(n, "D", 7) for n in (4, 5)),
        change(6, "U", 7),
        change(7, "D", 7),
    ]
    columns = (
        "change_id effect changed_columns old_status_id new_amount paid_invoice_touched"
    )
    assert report(
        invoice_change_audit,
        columns,
        invoice=[invoice(7)],
        invoice_change=change_log * 2,
    ) == [
        (1, "unchanged", None, 2, 10, False),
        (2, "altered", "payer_id,status_id,fail_cause", 2, 10, True),
        (4, "deleted", None, None, None, False),
        (5, "still_absent", None, None, None, False),
        (6, "created", None, None, 10, False),
        (7, "deleted", None, 2, None, True),
    ]


def test_dispute_matching_flags_unknown_and_ambiguous_order_ids(report):
    actual = report(
        dispute_order_matching,
        "order_id problem tickets appeals payin_client_id payout_client_id",
        invoice=[invoice(1), invoice(2), invoice(3)],
        withdraw=[withdraw(2, client_id=9), withdraw(3)],
        ticket=[ticket(1, 1), ticket(2, "02"), ticket(2, "02"), ticket(3, "0")],
        appeal=[appeal(1, 4), appeal(2, None)],
    )
    assert actual == [(2, "ambiguous", 1, 0, 1, 9), (4, "unknown", 0, 1, None, None)]


def test_ticket_and_appeal_reasons_match_only_on_canonical_integer_id(report):
    tickets = [
        ticket(n, n, reason) for n, reason in enumerate([None, "", 3, "03", 3], 1)
    ]
    appeals = [
        appeal(n, n, reason)
        for n, reason in [(1, None), (2, None), (3, 3), (4, 3), (6, 3)]
    ]
    actual = report(
        ticket_appeal_agreement, "order_id agreement", ticket=tickets, appeal=appeals
    )
    expected_labels = "both_accepted outcome_differs same_reason reason_differs ticket_only appeal_only"
    assert actual == list(enumerate(expected_labels.split(), 1))


def test_ticket_client_id_disambiguates_matching_orders(report):
    actual = report(
        ticket_order_resolution,
        "order_id resolution",
        invoice=[invoice(1, client_id=2), invoice(2), invoice(3, client_id=None)],
        withdraw=[withdraw(1), withdraw(2)],
        ticket=[ticket(n, n) for n in (1, 2, 3, 4, 4)],
    )
    assert actual == [
        (1, "payout"),
        (2, "ambiguous"),
        (3, "wrong_client"),
        (4, "unknown_order"),
    ]


def test_json_key_profile_counts_objects_using_last_value_of_duplicate_keys(report):
    texts = ['{"a": 1, "a": "1", "b": {"c": 1}}', "{}", "[1]", '{"a": ']
    tickets = [ticket(n, 1, ticket_info=text) for n, text in enumerate(texts)]
    columns = "source json_key value_type share"
    assert report(
        json_key_profile, columns, ticket=tickets * 2, withdraw=[withdraw(1, 5)]
    ) == [
        ("extra", "payerInfo", "object", 1),
        ("extra.payerInfo", "userID", "number", 1),
        ("extra.payerInfo", "wallet", "null", 1),
        ("ticket_info", "a", "string", 0.5),
        ("ticket_info", "b", "object", 0.5),
    ]


def test_canonical_payer_id_is_most_frequent_variant_with_lexicographic_tiebreak(
    report,
):
    payer_ids = ["ann", "ann", "Ann ", "7", "007", "0x", "x", None]
    payins = [invoice(n, payer_id=payer_id) for n, payer_id in enumerate(payer_ids)]
    actual = report(payer_id_variants, "payer_id usual_id", invoice=payins)
    assert actual == [("007", "007"), ("7", "007"), ("Ann ", "ann"), ("ann", "ann")]
