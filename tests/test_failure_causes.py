"""Tests for failure cause classification and reports. Messages and IP addresses are synthetic."""

from payops.plans.failures.causes import invoice_failure_causes
from payops.plans.failures.templates import fail_message_templates
from payops.plans.orders.history import RUSSIAN_HEADERS, payer_order_history
from payops.plans.support.tickets import rejected_ticket_causes
from tests.compare import query, values
from tests.tables import invoice, ticket, withdraw

# Each case is (status ID, error code, failure message, engine ID, expected cause).
CAUSE_CASES = [
    (2, 101, "suspicious request", 1, None),
    (None, 101, None, 1, None),
    (5, 101, "suspicious request", 1, "Blocked"),
    (5, 2009, "suspicious request", 1, "Suspicious Request"),
    (5, 2009, None, None, "Order Expired"),
    (
        5,
        0,
        "suspicious request, requests limit exceeded hardly",
        1,
        "Requests limit exceeded",
    ),
    (5, None, "x\n" * 9000 + "ip is in Form blacklist", 1, "IP is in Form Blacklist"),
    (5, None, None, 1, "No available engines"),
    (4, None, None, None, "Internal Error"),
    (4, None, "", None, "Unknown Reason"),
    (3, None, None, None, "Unknown Reason"),
    (3, 9999, "Suspicious request", 1, "not failed"),
    (1, None, None, None, "not failed"),
]


def _make_failed_invoices(*messages):
    return [
        invoice(n, status_id=5, fail_cause=message)
        for n, message in enumerate(messages)
    ]


def test_first_matching_rule_determines_failure_cause(spark, tables):
    rows = [
        invoice(
            n, status_id=status, error_code=code, fail_cause=message, engine_id=engine
        )
        for n, (status, code, message, engine, _) in enumerate(CAUSE_CASES)
    ]
    actual = values(
        invoice_failure_causes(spark, tables(invoice=rows)), "order_id", "failed_cause"
    )
    assert actual == [(n, case[-1]) for n, case in enumerate(CAUSE_CASES)]


def test_counts_every_rejected_ticket_row_with_exact_invoice_id_match(spark, tables):
    source = tables(
        invoice=[
            invoice(1, status_id=5, error_code=103),
            invoice(2, status_id=5, error_code=101),
        ],
        ticket=[ticket(1, 1, 2)] * 2
        + [ticket(2, 2, 2), ticket(3, "02", 2), ticket(4, 2)],
    )
    period = ("2025-09-01", "2025-09-10")
    assert rejected_ticket_causes(spark, source, *period).collect() == []
    result_df = rejected_ticket_causes(spark, source, *period, whole_days=True)
    assert result_df.collect() == [("No funds", 2, 1), ("Blocked", 1, 2)]


def test_order_history_sorts_newest_first_and_treats_parameters_as_literals(
    spark, tables
):
    payer = "o'h%"
    source = tables(
        invoice=[
            invoice(1, payer_id=payer, created_at="2025-01-01", status_id=5),
            invoice(2, payer_id=payer),
            invoice(3, payer_id=payer, created_at=None, client_id=3),
            invoice(4, payer_id=payer, status_id=99),
            invoice(5, payer_id="o'hara"),
        ],
        withdraw=[withdraw(2, payer, status_id=5)],
    )
    history_df = payer_order_history(spark, source, payer, russian_headings=True)
    assert history_df.columns == [*RUSSIAN_HEADERS.values(), "failed_cause", "position"]
    assert history_df.select(
        "Номер ордера", "Тип ордера", "failed_cause", "position"
    ).collect() == [
        (3, "payin", None, 1),
        (2, "payin", None, 2),
        (2, "payout", None, 3),
        (1, "payin", "No available engines", 4),
    ]


def test_templates_mask_values_and_merge_messages_differing_by_one_token(spark, tables):
    rows = _make_failed_invoices(
        *(f"bank {name} is down" for name in ("alpha", "beta", "gamma", "delta")),
        *(
            "No answer from 192.0.2.1 after 30 s",
            "no  answer from 192.0.2.77 after 5 s",
        ),
        *("IP is in API blacklist", "ip is in api blacklist"),
        *("dump " + "at frame 7 " * repeats + "out of memory" for repeats in (3, 4000)),
        *(
            "seen only once",
            "suspicious request",
            "suspicious request",
            "",
            " ",
            " ",
            None,
        ),
    )
    result_df = fail_message_templates(spark, tables(invoice=rows))
    assert values(result_df, "template", "invoices", "phrase", "resembles") == [
        ("bank <*> is down", 4, "is down", None),
        ("dump at frame <n> out of memory", 2, "out of memory", None),
        (
            "ip is in api blacklist",
            2,
            "ip is in api blacklist",
            "IP is in API Blacklist",
        ),
        ("no answer from <ip> after <n> s", 2, "no answer from", None),
    ]


def test_few_templates_cover_all_unrecognised_messages(spark, sample):
    ((unrecognised_count, distinct_count),) = query(
        sample,
        r"""
        SELECT count(*), count(DISTINCT fail_cause)
        FROM invoice ANTI JOIN error_code_list USING (error_code)
        WHERE status_id <> 2 AND regexp_matches(fail_cause, '\S') AND NOT regexp_matches(fail_cause,
            'temporarily blocked for|requests limit exceeded|ip is in (API|Form) blacklist'
            || '|suspicious request|primary traffic blocked')
        """,
    )
    invoice_counts = values(
        fail_message_templates(spark, sample, min_invoices=1), "invoices"
    )
    assert sum(invoice_counts) == unrecognised_count
    assert len(invoice_counts) < distinct_count / 10
