-- How many of each client's first-time payers of a month pay in each later month.
WITH visits AS (
    SELECT client_id, payer_id, date_trunc('month', created_at)::DATE AS month,
           date_trunc('month', min(created_at) OVER (PARTITION BY client_id, payer_id))::DATE
               AS cohort_month
    FROM invoice
    WHERE status_id = 2 AND payer_id IS NOT NULL AND client_id IS NOT NULL
      AND created_at IS NOT NULL
), cohorts AS (
    SELECT client_id, cohort_month, count(DISTINCT payer_id) AS cohort_size,
           date_diff('month', cohort_month, (SELECT max(month) FROM visits)) AS age
    FROM visits
    GROUP BY client_id, cohort_month
), grid AS (
    SELECT *, unnest(range(age + 1))::INT AS months_since FROM cohorts
)
SELECT g.client_id, g.cohort_month, months_since, cohort_size,
       count(DISTINCT payer_id) AS active_payers,
       count(DISTINCT payer_id) / cohort_size AS retention
FROM grid g
LEFT JOIN visits v ON v.client_id = g.client_id AND v.cohort_month = g.cohort_month
    AND date_diff('month', v.cohort_month, v.month) = months_since
GROUP BY g.client_id, g.cohort_month, months_since, cohort_size
