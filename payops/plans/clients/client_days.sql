-- Invoice counts per client and day.
SELECT client_id, created_at::DATE AS created_day, count(*) AS invoices,
       count(*) FILTER (status_id = 2) AS successes,
       count(*) FILTER (engine_id IS NULL) AS unissued
FROM invoice
WHERE client_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
