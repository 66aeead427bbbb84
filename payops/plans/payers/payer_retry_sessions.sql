-- Each payer's attempts at a client, in sessions that a pause of over 30 minutes ends.
WITH marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER in_turn + INTERVAL 30 MINUTE, true)
                  AS opens
    FROM invoice
    WHERE payer_id IS NOT NULL AND client_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_turn AS (PARTITION BY payer_id, client_id ORDER BY created_at, id)
), sessions AS (
    SELECT *, max(created_at) FILTER (opens)
                  OVER (PARTITION BY payer_id, client_id ORDER BY created_at, id) AS started_at
    FROM marked
)
SELECT payer_id, client_id, started_at, max(created_at) AS ended_at, count(*) AS attempts,
       count(*) FILTER (status_id = 2) AS successes,
       list_position(list(status_id ORDER BY created_at, id), 2)::BIGINT AS tries_to_success
FROM sessions
GROUP BY ALL
