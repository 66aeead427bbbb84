-- The active payers' order figures from 2025-09-03 through 2025-09-09, ranked by successes.
-- uses: named_orders, top_payers_refresh
WITH figures AS (
    SELECT payer_id, currency, client_name, order_type, count(*) AS total_orders,
           CASE WHEN count(status_id) > 0 THEN count(*) FILTER (is_success) END AS success_orders,
           sum(if(is_success, amount, 0))::DECIMAL(28, 2) AS amount_success,
           (sum(1) FILTER (is_issued))::BIGINT AS banking_details_issued_count,
           max(created_at) AS last_order_date, min(created_at) AS first_order_date
    FROM named_orders
    JOIN top_payers_refresh USING (payer_id)
    WHERE is_listed AND created_at BETWEEN '2025-09-03' AND '2025-09-09 23:59:59'
    GROUP BY payer_id, currency, client_name, order_type
)
SELECT *, rank() OVER (ORDER BY success_orders DESC NULLS FIRST) AS success_rank
FROM figures
