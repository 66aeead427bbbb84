-- The current invoices per client, currency and status once all changes have arrived.
-- uses: current_invoices
SELECT client_id, currency_id, status_id, count(*) AS invoices,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM current_invoices
GROUP BY ALL
