-- Each account's successful payins against its successful payouts.
-- uses: named_orders
WITH sides AS (
    SELECT payer_id, client_id, currency_id,
           count(*) FILTER (order_type = 'payin') AS payins,
           count(*) FILTER (order_type = 'payout') AS payouts,
           coalesce(sum(amount) FILTER (order_type = 'payin'), 0)::DECIMAL(28, 2) AS paid_in,
           coalesce(sum(amount) FILTER (order_type = 'payout'), 0)::DECIMAL(28, 2) AS paid_out
    FROM named_orders
    WHERE is_success AND payer_id IS NOT NULL AND client_id IS NOT NULL AND currency_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (paid_in - paid_out)::DECIMAL(28, 2) AS net_amount,
       CASE WHEN payins > 0 AND payouts > 0 THEN 'both'
            WHEN payins > 0 THEN 'payin_only' ELSE 'payout_only' END AS flow
FROM sides
