-- All orders, without the payers and wallets of those whose payer has none from 2025-03-15 on.
-- uses: payouts
WITH orders AS (
    SELECT 'payin' AS order_type, id AS order_id, payer_id, NULL AS wallet, NULL AS method, amount,
           created_at
    FROM invoice
    UNION ALL
    SELECT 'payout', id, payer_id, wallet,
           list_reverse(json_extract_string(document, '$.*'))
               [list_position(list_reverse(json_keys(document)), 'method')],
           amount, created_at
    FROM payouts
), judged AS (
    SELECT *, payer_id IS NOT NULL AND coalesce(
               max(created_at) OVER (PARTITION BY payer_id) < DATE '2025-03-15', false
           ) AS erased
    FROM orders
)
SELECT * REPLACE (if(erased, NULL, payer_id) AS payer_id, if(erased, NULL, wallet) AS wallet)
FROM judged
