-- The orders of every payer at every client, newest first.
-- uses: named_orders, order_statuses, invoice_failure_causes
SELECT payer_id, o.order_id, client_name, currency, status, amount, is_issued AS details_issued,
       created_at, order_type, failed_cause,
       row_number() OVER (
           PARTITION BY payer_id, client_name
           ORDER BY created_at DESC NULLS FIRST, o.order_id, order_type
       ) AS position
FROM named_orders o
JOIN order_statuses USING (order_type, status_id)
LEFT JOIN invoice_failure_causes f ON f.order_id = if(order_type = 'payin', o.order_id, NULL)
WHERE is_listed
