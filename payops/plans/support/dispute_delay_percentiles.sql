-- Percentiles of the time from an order to its first dispute, per type and month of the order.
-- uses: named_orders, ticket_rows
WITH disputes AS (
    SELECT order_id, created_at FROM ticket_rows UNION ALL SELECT order_id, created_at FROM appeal
), delays AS (
    SELECT order_type, order_id, date_trunc('month', o.created_at)::DATE AS month,
           min(epoch_us(d.created_at) - epoch_us(o.created_at)) / 1e6 AS seconds
    FROM named_orders o JOIN disputes d USING (order_id)
    WHERE d.created_at >= o.created_at
    GROUP BY ALL
), months AS (
    SELECT order_type, month, count(*) AS disputed, list(seconds ORDER BY seconds) AS sorted
    FROM delays
    GROUP BY ALL
)
SELECT order_type, month, disputed,
       sorted[(50 * disputed + 99) // 100] AS p50_seconds,
       sorted[(90 * disputed + 99) // 100] AS p90_seconds,
       sorted[(99 * disputed + 99) // 100] AS p99_seconds
FROM months
