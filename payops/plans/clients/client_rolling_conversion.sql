-- Each client's success rate over a moving week, and the rate of a week earlier.
-- uses: client_days
WITH calendar AS (
    SELECT client_id,
           unnest(generate_series(min(created_day), max(created_day), INTERVAL 1 DAY))::DATE
               AS created_day
    FROM client_days
    GROUP BY client_id
), weeks AS (
    SELECT client_id, created_day, coalesce(d.invoices, 0) AS invoices,
           coalesce(d.successes, 0) AS successes,
           coalesce(sum(d.invoices) OVER week, 0)::BIGINT AS invoices_7d,
           coalesce(sum(d.successes) OVER week, 0)::BIGINT AS successes_7d,
           sum(d.successes) OVER week / sum(d.invoices) OVER week AS success_rate_7d
    FROM calendar LEFT JOIN client_days d USING (client_id, created_day)
    WINDOW week AS (PARTITION BY client_id ORDER BY created_day RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT w.*, earlier.success_rate_7d AS previous_rate_7d
FROM weeks w
LEFT JOIN weeks earlier
    ON earlier.client_id = w.client_id AND earlier.created_day = w.created_day - 7
