"""Test the payer tables' business rules on small inputs with hand-calculated expected results."""

from math import inf
from payops.plans.support.tickets import latest_ticket_per_order
from tests.compare import values
from tests.tables import ticket

TICKET_COUNTS = ["tickets_count", "count_rejected_tickets"]


def test_latest_ticket_is_selected_before_date_filter(spark, tables):
    late_tickets = [ticket(1, 1), ticket(2, 1, created_at="2025-09-16")]
    null_date_tickets = [ticket(3, 2, created_at=None), ticket(4, 2)]
    tied_tickets = [ticket(6, " 003 ", reason=""), ticket(5, 3)]
    invalid_order_tickets = [ticket(7, "0"), ticket(8, None), ticket(9, "abc")]
    latest_df = latest_ticket_per_order(
        spark,
        tables(
            ticket=late_tickets
            + null_date_tickets
            + tied_tickets
            + invalid_order_tickets
        ),
    )
    assert values(latest_df, "order_id", "ticket_id", "has_decline_reason") == [
        (3, 6, True)
    ]
