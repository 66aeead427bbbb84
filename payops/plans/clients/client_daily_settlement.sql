-- Each client's daily money in and out per currency, with the closing balance.
-- uses: named_orders
WITH days AS (
    SELECT client_id, currency_id, created_at::DATE AS created_day,
           coalesce(sum(amount) FILTER (order_type = 'payin'), 0)::DECIMAL(28, 2) AS paid_in,
           coalesce(sum(amount) FILTER (order_type = 'payout'), 0)::DECIMAL(28, 2) AS paid_out
    FROM named_orders
    WHERE is_success
      AND client_id IS NOT NULL AND currency_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(paid_in) OVER so_far - sum(paid_out) OVER so_far)::DECIMAL(28, 2) AS balance
FROM days
WINDOW so_far AS (PARTITION BY client_id, currency_id ORDER BY created_day)
