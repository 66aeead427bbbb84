-- The ten-minute windows in which a payer failed at least five times.
SELECT payer_id, time_bucket(INTERVAL 5 MINUTE, created_at) - to_minutes(shift) AS window_start,
       count(*) AS failures, count(*) FILTER (engine_id IS NULL) AS unissued,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM (SELECT *, unnest([0, 5]) AS shift FROM invoice)
WHERE status_id IN (3, 4, 5) AND payer_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
