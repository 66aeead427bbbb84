-- Each changed invoice's runs of equal status, with the time for which each held.
WITH states AS (
    SELECT DISTINCT invoice_id, change_id, changed_at, op = 'D' AS deleted,
           CASE WHEN op <> 'D' THEN status_id END AS status_id
    FROM invoice_change
    WHERE op IN ('I', 'U', 'D')
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY change_id)
              - row_number() OVER (PARTITION BY invoice_id, deleted, status_id ORDER BY change_id)
                  AS island
    FROM states
), versions AS (
    SELECT invoice_id, status_id, deleted, min(change_id) AS first_change,
           arg_min(changed_at, change_id) AS valid_from, count(*) AS changes
    FROM islands
    GROUP BY invoice_id, status_id, deleted, island
)
SELECT invoice_id, row_number() OVER in_turn AS version, status_id, deleted, valid_from,
       lead(valid_from) OVER in_turn AS valid_to, changes
FROM versions
WINDOW in_turn AS (PARTITION BY invoice_id ORDER BY first_change)
