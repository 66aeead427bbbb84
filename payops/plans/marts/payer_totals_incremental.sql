-- The payer totals once every dated order has been delivered.
-- uses: named_orders
SELECT payer_id, currency, client_name, order_type, count(*) AS total_orders,
       count(*) FILTER (is_success) AS success_orders,
       coalesce(sum(amount) FILTER (is_success), 0)::DECIMAL(28, 2) AS amount_success,
       count(*) FILTER (is_issued) AS banking_details_issued_count,
       max(created_at) AS last_order_date, min(created_at) AS first_order_date
FROM named_orders
WHERE created_at IS NOT NULL AND payer_id IS NOT NULL
  AND currency IS NOT NULL AND client_name IS NOT NULL
GROUP BY ALL
