-- Created, issued and paid orders per order type, client and month, with subtotals.
-- uses: named_orders
WITH funnel AS (
    SELECT CASE WHEN grouping(client_id) = 1 THEN 'type'
                WHEN grouping(month) = 1 THEN 'client' ELSE 'month' END AS level,
           order_type, client_id, month, count(*) AS orders,
           count(*) FILTER (is_issued) AS issued, count(*) FILTER (is_success) AS successes,
           count(DISTINCT payer_id) AS payers
    FROM (SELECT *, date_trunc('month', created_at)::DATE AS month FROM named_orders)
    WHERE created_at IS NOT NULL
    GROUP BY order_type, ROLLUP (client_id, month)
)
SELECT *, issued / orders AS conversion_issued,
       CASE WHEN issued > 0 THEN successes / issued
            WHEN successes > 0 THEN 'Infinity'::DOUBLE END AS conversion_payment
FROM funnel
