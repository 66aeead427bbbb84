-- The orders that each usable request asks for, counted per tile of its own period.
-- uses: report_period_dates, named_orders
WITH starts AS (
    SELECT request_id, payer_id, client_name, end_day,
           start_day + 7 * unnest(range(tiles))::INT AS window_start
    FROM report_period_dates JOIN report_request ON id = request_id
), windows AS (
    SELECT *, least(window_start + 6, end_day) AS window_end FROM starts
)
SELECT request_id, window_start, window_end,
       count(*) FILTER (order_type = 'payin') AS payins,
       count(*) FILTER (order_type = 'payout') AS payouts,
       count(*) FILTER (is_success) AS success_orders
FROM windows w
LEFT JOIN named_orders o ON o.payer_id = w.payer_id AND o.client_name = w.client_name
    AND created_at BETWEEN window_start AND window_end + TIME '23:59:59'
GROUP BY ALL
