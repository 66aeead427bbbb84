-- The summer's payouts that the daily report counts as successes, beside those really paid.
-- uses: named_orders
WITH figures AS (
    SELECT client_id, client_name, currency,
           count(*) FILTER (status_id = 2) AS reported_successes,
           count(*) FILTER (status_id = 4) AS paid_payouts,
           coalesce(sum(amount) FILTER (status_id = 2), 0)::DECIMAL(28, 2) AS reported_amount,
           coalesce(sum(amount) FILTER (status_id = 4), 0)::DECIMAL(28, 2) AS paid_amount
    FROM named_orders
    WHERE order_type = 'payout' AND is_listed AND status_id IN (2, 4)
      AND created_at::DATE BETWEEN '2025-06-01' AND '2025-08-31'
      AND created_at::TIME <= TIME '23:59:59'
    GROUP BY ALL
)
SELECT *, (paid_amount - reported_amount)::DECIMAL(28, 2) AS understated_by
FROM figures
