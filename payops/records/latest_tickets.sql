-- Each order number's latest ticket.
-- uses: ticket_rows
SELECT DISTINCT ON (order_id) *
FROM ticket_rows
WHERE order_id IS NOT NULL
ORDER BY order_id, created_at DESC NULLS FIRST, ticket_id DESC
