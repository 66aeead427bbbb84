-- Each account's balance after each of its successful orders.
-- uses: named_orders
WITH entries AS (
    SELECT *, if(order_type = 'payin', amount, -amount) AS signed_amount
    FROM named_orders
    WHERE is_success AND payer_id IS NOT NULL AND client_id IS NOT NULL AND currency_id IS NOT NULL
      AND amount IS NOT NULL AND created_at IS NOT NULL
)
SELECT order_type, order_id, payer_id, client_id, currency_id, created_at,
       row_number() OVER account AS position, signed_amount,
       (sum(signed_amount) OVER account)::DECIMAL(28, 2) AS balance
FROM entries
WINDOW account AS (
    PARTITION BY payer_id, client_id, currency_id ORDER BY created_at, order_type, order_id
)
