-- The active payers of 2025-09-15.
SELECT DISTINCT payer_id
FROM invoice
WHERE created_at >= CASE WHEN status_id = 2 THEN DATE '2025-08-16' ELSE DATE '2025-09-08' END
