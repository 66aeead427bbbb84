-- The figures by which payers are divided into segments on 2025-09-15.
SELECT payer_id, count(*) AS invoices,
       count(*) FILTER (status_id = 2) / count(*) AS success_rate,
       count(engine_id) / count(*) AS issued_rate,
       (DATE '2025-09-15' - max(created_at)::DATE)::INT AS days_since_last
FROM invoice
WHERE payer_id IS NOT NULL AND created_at < DATE '2025-09-16'
GROUP BY payer_id
