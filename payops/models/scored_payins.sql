-- The invoices that the payin model scores, with their outcome.
SELECT id AS order_id, (status_id = 2)::INT AS label
FROM invoice
WHERE engine_id IS NOT NULL AND status_id IN (2, 3, 4, 5) AND created_at >= DATE '2025-08-01'
