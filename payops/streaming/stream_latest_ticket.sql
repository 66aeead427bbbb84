-- Each order's latest ticket and number of tickets once all tickets have arrived.
-- uses: ticket_rows, latest_tickets
SELECT order_id, ticket_id, status_id, created_at, is_rejected AS has_decline_reason, tickets
FROM latest_tickets
JOIN (SELECT order_id, count(DISTINCT ticket_id) AS tickets FROM ticket_rows GROUP BY order_id)
    USING (order_id)
