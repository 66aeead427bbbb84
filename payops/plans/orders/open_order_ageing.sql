-- The orders without an outcome on 2025-09-15, by age.
-- uses: named_orders
WITH waiting AS (
    SELECT *, DATE '2025-09-15' - created_at::DATE AS age
    FROM named_orders
    WHERE status_id = 1 OR (order_type = 'payout' AND status_id IN (2, 6))
)
SELECT order_type, status_id, client_id, currency_id,
       CASE WHEN age < 1 THEN 0 WHEN age < 3 THEN 1 WHEN age < 7 THEN 3
            WHEN age < 30 THEN 7 WHEN age < 90 THEN 30 ELSE 90 END AS min_age_days,
       count(*) AS orders, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       min(created_at) AS oldest_at
FROM waiting
WHERE age >= 0
GROUP BY ALL
