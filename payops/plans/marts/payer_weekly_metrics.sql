-- The active payers' order and ticket figures per tile.
-- uses: named_orders, year_tiles, top_payers_refresh, payer_ticket_metrics
WITH figures AS (
    SELECT window_start, window_end, payer_id, currency, client_name, order_type,
           count(*) AS total_orders,
           count(*) FILTER (is_success) AS success_orders,
           coalesce(sum(amount) FILTER (is_success), 0)::DECIMAL(28, 2) AS amount_success,
           count(*) FILTER (is_issued) AS banking_details_issued_count,
           max(created_at) AS last_order_date, min(created_at) AS first_order_date
    FROM named_orders
    JOIN top_payers_refresh USING (payer_id)
    JOIN year_tiles ON created_at BETWEEN first_at AND last_at
    WHERE currency IS NOT NULL AND client_name IS NOT NULL
    GROUP BY ALL
)
SELECT figures.*, tickets_count, count_rejected_tickets
FROM figures
LEFT JOIN payer_ticket_metrics USING (window_start, payer_id, currency, client_name, order_type)
