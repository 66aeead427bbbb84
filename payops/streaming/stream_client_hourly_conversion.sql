-- The hourly order figures once all orders have arrived.
-- uses: named_orders
SELECT date_trunc('hour', created_at) AS hour_start, order_type, client_id, currency_id,
       count(*) AS orders, count(*) FILTER (is_issued) AS issued,
       count(*) FILTER (is_success) AS successes,
       coalesce(sum(amount) FILTER (is_success), 0)::DECIMAL(28, 2) AS amount_success
FROM named_orders
WHERE created_at IS NOT NULL
GROUP BY ALL
