-- The payers with at least three failures at a client since their last success there.
WITH attempts AS (
    SELECT *, max(created_at) FILTER (status_id = 2) OVER (PARTITION BY payer_id, client_id)
                  AS last_success_at
    FROM invoice
    WHERE payer_id IS NOT NULL AND client_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT payer_id, client_id, last_success_at, count(*) AS failures,
       min(created_at) AS first_failure_at, max(created_at) AS last_failure_at
FROM attempts
WHERE status_id IN (3, 4, 5) AND (last_success_at IS NULL OR created_at > last_success_at)
GROUP BY ALL
HAVING count(*) >= 3
