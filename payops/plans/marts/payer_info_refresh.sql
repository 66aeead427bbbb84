-- The payer dashboard: the tiles of the year added up, for groups with a success.
-- uses: payer_weekly_metrics
WITH totals AS (
    SELECT payer_id, currency, client_name, order_type,
           sum(total_orders)::BIGINT AS total_orders,
           sum(success_orders)::BIGINT AS success_orders,
           sum(amount_success)::DECIMAL(28, 2) AS amount_success,
           sum(banking_details_issued_count)::BIGINT AS banking_details_issued_count,
           max(last_order_date) AS last_order_date, min(first_order_date) AS first_order_date,
           coalesce(sum(tickets_count), 0)::BIGINT AS tickets_count,
           coalesce(sum(count_rejected_tickets), 0)::BIGINT AS count_rejected_tickets
    FROM payer_weekly_metrics
    GROUP BY ALL
)
SELECT *,
       coalesce(success_orders / nullif(banking_details_issued_count, 0), 'Infinity'::DOUBLE)
           AS conversion_payment,
       banking_details_issued_count / total_orders AS conversion_issued
FROM totals
WHERE success_orders > 0
