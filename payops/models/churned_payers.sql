-- The payers of the 30 days before 2025-08-16, and whether they stayed away for the next 30.
SELECT payer_id, count(*) FILTER (created_at < DATE '2025-08-16') AS recent_invoices,
       (max(created_at) < DATE '2025-08-16')::INT AS label
FROM invoice
WHERE payer_id IS NOT NULL AND created_at >= DATE '2025-07-17' AND created_at < DATE '2025-09-15'
GROUP BY payer_id
HAVING recent_invoices > 0
