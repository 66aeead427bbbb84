-- Each engine's traffic, success and appeals within a week and currency.
WITH figures AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, currency_id, engine_id,
           count(*) AS invoices, count(*) FILTER (status_id = 2) AS successes,
           coalesce(sum(amount) FILTER (status_id = 2), 0)::DECIMAL(28, 2) AS amount_success,
           count(*) FILTER (id IN (SELECT order_id FROM appeal)) AS appealed
    FROM invoice
    WHERE engine_id IS NOT NULL AND currency_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY week_start, currency_id, engine_id
)
SELECT *, successes / invoices AS success_rate,
       invoices / sum(invoices) OVER (PARTITION BY week_start, currency_id) AS traffic_share,
       rank() OVER (PARTITION BY week_start, currency_id ORDER BY successes / invoices DESC)
           AS success_rank
FROM figures
