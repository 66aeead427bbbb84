-- The size and turnover of the list of active payers on each day of 2025 through September 15.
WITH kept AS (
    SELECT DISTINCT payer_id, created_at::DATE AS day,
           CASE WHEN status_id = 2 THEN 30 ELSE 7 END AS days
    FROM invoice
    WHERE payer_id IS NOT NULL AND created_at IS NOT NULL
), listed AS (
    SELECT DISTINCT payer_id, day + unnest(range(days + 1))::INT AS run_date FROM kept
), counts AS (
    SELECT run_date, count(today.payer_id) AS active_payers,
           count(*) FILTER (yesterday.payer_id IS NULL) AS entered,
           count(*) FILTER (today.payer_id IS NULL) AS dropped
    FROM listed today
    FULL JOIN (SELECT payer_id, run_date + 1 AS run_date FROM listed) yesterday
        USING (payer_id, run_date)
    GROUP BY run_date
), calendar AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-09-15', INTERVAL 1 DAY))::DATE
               AS run_date
)
SELECT run_date, coalesce(active_payers, 0) AS active_payers, coalesce(entered, 0) AS entered,
       coalesce(dropped, 0) AS dropped
FROM calendar LEFT JOIN counts USING (run_date)
