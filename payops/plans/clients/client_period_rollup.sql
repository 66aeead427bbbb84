-- The daily client report totalled over its period.
-- uses: client_daily_appeals_export
SELECT client_id, currency, order_type, sum(orders_count)::BIGINT AS orders_count,
       sum(orders_count_success)::BIGINT AS orders_count_success,
       coalesce(sum(amount_success), 0)::DECIMAL(28, 2) AS amount_success,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
       sum(count_appeal)::BIGINT AS count_appeal,
       sum(reason_1)::BIGINT AS reason_1, sum(reason_2)::BIGINT AS reason_2,
       sum(reason_3)::BIGINT AS reason_3, sum(reason_4)::BIGINT AS reason_4,
       sum(reason_5)::BIGINT AS reason_5, sum(reason_6)::BIGINT AS reason_6,
       sum(reason_7)::BIGINT AS reason_7, sum(reason_8)::BIGINT AS reason_8
FROM client_daily_appeals_export
WHERE currency IS NOT NULL
GROUP BY ALL
