-- Each payer's last active day once all invoices have arrived.
SELECT payer_id, max(created_at) AS last_invoice_at,
       max(created_at) FILTER (status_id = 2) AS last_success_at,
       max(created_at::DATE + if(status_id = 2, 30, 7)) AS active_until,
       active_until >= DATE '2025-09-15' AS is_active
FROM invoice
WHERE payer_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY payer_id
