-- Disputed order numbers that are not the id of exactly one order.
-- uses: ticket_rows
WITH ticketed AS (
    SELECT order_id, count(DISTINCT ticket_id) AS tickets FROM ticket_rows GROUP BY order_id
), appealed AS (
    SELECT order_id, count(*) AS appeals FROM appeal GROUP BY order_id
)
SELECT order_id, if(i.id IS NULL, 'unknown', 'ambiguous') AS problem,
       coalesce(tickets, 0) AS tickets, coalesce(appeals, 0) AS appeals,
       i.client_id AS payin_client_id, w.client_id AS payout_client_id
FROM ticketed FULL JOIN appealed USING (order_id)
LEFT JOIN invoice i ON i.id = order_id
LEFT JOIN withdraw w ON w.id = order_id
WHERE order_id IS NOT NULL AND (i.id IS NULL) = (w.id IS NULL)
