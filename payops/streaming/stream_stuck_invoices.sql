-- The new invoices that were not settled within 15 minutes.
WITH openings AS (
    SELECT * FROM invoice_change
    WHERE op = 'I' AND status_id = 1
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY change_id) = 1
), settlements AS (
    SELECT * FROM invoice_change WHERE op = 'D' OR (op IN ('I', 'U') AND status_id <> 1)
)
SELECT o.invoice_id, o.client_id, o.changed_at AS opened_at, s.changed_at AS settled_at
FROM openings o
ASOF LEFT JOIN settlements s ON s.invoice_id = o.invoice_id AND o.change_id < s.change_id
WHERE s.changed_at IS NULL OR s.changed_at > o.changed_at + INTERVAL 15 MINUTE
