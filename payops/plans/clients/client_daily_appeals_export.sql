-- The daily client report from 2025-06-01 through 2025-08-31.
-- uses: named_orders, latest_appeal_per_order
WITH appealed AS (
    -- The decline reasons that the report counts, in the order of its columns.
    SELECT *, list_position([
               'Изображение не является чеком', 'Поддельный чек', 'Неправильная дата/время',
               'Не совпадают реквизиты', 'Другой получатель', 'Запросите, пожалуйста, выписку',
               'Автоотклонение', 'Повторный чек'
           ], reason) AS reason_no
    FROM named_orders
    LEFT JOIN latest_appeal_per_order USING (order_id)
    WHERE is_listed AND created_at::DATE BETWEEN '2025-06-01' AND '2025-08-31'
      AND created_at::TIME <= TIME '23:59:59'
)
SELECT client_id, client_name, currency, count(*) AS orders_count,
       count(*) FILTER (is_issued) AS count_get_engine,
       count(*) FILTER (status_id = 2) AS orders_count_success,
       (sum(amount) FILTER (status_id = 2))::DECIMAL(28, 2) AS amount_success,
       sum(amount)::DECIMAL(28, 2) AS amount,
       count(appeal_id) AS count_appeal, count(reason) AS count_reject_appeals,
       count(*) FILTER (reason_no = 1) AS reason_1, count(*) FILTER (reason_no = 2) AS reason_2,
       count(*) FILTER (reason_no = 3) AS reason_3, count(*) FILTER (reason_no = 4) AS reason_4,
       count(*) FILTER (reason_no = 5) AS reason_5, count(*) FILTER (reason_no = 6) AS reason_6,
       count(*) FILTER (reason_no = 7) AS reason_7, count(*) FILTER (reason_no = 8) AS reason_8,
       order_type, strftime(created_at, '%Y-%m-%d') AS processing_date
FROM appealed
GROUP BY ALL
