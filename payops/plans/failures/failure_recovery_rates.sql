-- Per error code, the failures that the payer made good at the same client within the hour.
WITH waits AS (
    SELECT f.error_code, (epoch_us(min(s.created_at)) - epoch_us(f.created_at)) / 1e6 AS wait
    FROM invoice f
    LEFT JOIN (SELECT * FROM invoice WHERE status_id = 2) s
        ON s.payer_id = f.payer_id AND s.client_id = f.client_id
        AND s.created_at > f.created_at AND s.created_at <= f.created_at + INTERVAL 60 MINUTE
    WHERE f.status_id IN (3, 4, 5) AND f.payer_id IS NOT NULL AND f.client_id IS NOT NULL
      AND f.created_at IS NOT NULL
    GROUP BY f.id, f.error_code, f.created_at
)
SELECT error_code, count(*) AS failures, count(wait) AS recovered,
       count(wait) / count(*) AS recovery_rate, avg(wait) AS mean_wait_seconds
FROM waits
GROUP BY error_code
