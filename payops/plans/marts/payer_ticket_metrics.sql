-- Ticketed and rejected orders per payer group and tile of the latest ticket.
-- uses: named_orders, latest_tickets, year_tiles
SELECT window_start, payer_id, currency, client_name, order_type,
       count(*) AS tickets_count, count(*) FILTER (is_rejected) AS count_rejected_tickets
FROM latest_tickets t
JOIN year_tiles ON t.created_at BETWEEN first_at AND last_at
JOIN named_orders USING (order_id)
WHERE payer_id IS NOT NULL AND currency IS NOT NULL AND client_name IS NOT NULL
GROUP BY ALL
