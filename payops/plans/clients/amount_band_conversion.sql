-- Issuing, success and appeals by the greatest power of ten that an amount reaches.
-- uses: named_orders
WITH bands AS (
    SELECT ('1e' || power)::DECIMAL(18, 2) AS band_floor FROM range(-2, 16) powers(power)
), priced AS (
    SELECT * FROM named_orders WHERE currency_id IS NOT NULL AND amount > 0
)
SELECT order_type, currency_id, band_floor, count(*) AS orders,
       count(*) FILTER (is_issued) AS issued, count(*) FILTER (is_success) AS successes,
       count(*) FILTER (order_id IN (SELECT order_id FROM appeal)) AS appealed,
       coalesce(sum(amount) FILTER (is_success), 0)::DECIMAL(28, 2) AS amount_success,
       count(*) FILTER (is_success) / count(*) AS success_rate
FROM priced ASOF JOIN bands ON amount >= band_floor
GROUP BY order_type, currency_id, band_floor
