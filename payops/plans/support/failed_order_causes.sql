-- The causes of the failed invoices with an error code that closed tickets name.
-- uses: closed_tickets, invoice_failure_causes
SELECT order_id, error_code, failed_cause
FROM invoice_failure_causes SEMI JOIN closed_tickets USING (order_id)
WHERE status_id <> 2 AND error_code <> 0
