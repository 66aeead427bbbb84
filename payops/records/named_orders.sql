-- Payins and payouts as one relation, with the names of their client and currency.
-- uses: payouts
SELECT o.*, c.name AS client_name, m.system_name AS currency,
       c.id IS NOT NULL AND m.id IS NOT NULL AS is_listed
FROM (
    SELECT 'payin' AS order_type, id AS order_id, payer_id, client_id, currency_id, status_id,
           status_id = 2 AS is_success, engine_id IS NOT NULL AS is_issued, amount, created_at
    FROM invoice
    UNION ALL
    SELECT 'payout', id, payer_id, client_id, currency_id, status_id,
           status_id = 4, engine_ids IS NOT NULL, amount, created_at
    FROM payouts
) o
LEFT JOIN client c ON c.id = o.client_id
LEFT JOIN currency_list m ON m.id = o.currency_id
