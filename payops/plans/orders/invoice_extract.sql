-- Daily control totals of the invoices.
SELECT created_at::DATE AS created_day, count(*) AS invoices, count(DISTINCT payer_id) AS payers,
       sum(amount)::DECIMAL(28, 2) AS amount, min(created_at) AS first_at,
       max(created_at) AS last_at
FROM invoice
GROUP BY ALL
