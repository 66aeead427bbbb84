-- Who entered, left or stayed on the list of active payers between 2025-09-08 and 2025-09-15.
WITH days AS (
    SELECT payer_id, created_at, created_at::DATE AS first_day,
           created_at::DATE + CASE WHEN status_id = 2 THEN 30 ELSE 7 END AS last_day
    FROM invoice
    WHERE payer_id IS NOT NULL AND created_at < DATE '2025-09-16'
), payers AS (
    SELECT payer_id, max(created_at) AS last_invoice_at,
           bool_or(DATE '2025-09-08' BETWEEN first_day AND last_day) AS was_active,
           bool_or(DATE '2025-09-15' BETWEEN first_day AND last_day) AS is_active
    FROM days
    GROUP BY payer_id
)
SELECT payer_id,
       CASE WHEN was_active AND is_active THEN 'stayed'
            WHEN is_active THEN 'entered' ELSE 'left' END AS movement,
       last_invoice_at
FROM payers
WHERE was_active OR is_active
