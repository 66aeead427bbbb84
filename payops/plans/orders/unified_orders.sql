-- The orders of both types whose client and currency are listed.
-- uses: named_orders
SELECT order_type, order_id, payer_id, client_id, client_name, currency, status_id, is_success,
       is_issued::INT AS banking_details_issued, amount, created_at,
       created_at::DATE AS created_day
FROM named_orders
WHERE is_listed
