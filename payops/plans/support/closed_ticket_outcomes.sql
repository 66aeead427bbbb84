-- Closed ticket rows with their outcome and the cause of the invoice that they name exactly.
-- uses: closed_tickets, invoice_failure_causes
SELECT ticket_id, client_text AS client_id, if(is_rejected, 'reject', 'success') AS failed_flg,
       order_text AS order_id, error_code, failed_cause
FROM closed_tickets
LEFT JOIN invoice_failure_causes f
    ON f.order_id::VARCHAR = order_text AND f.status_id <> 2 AND error_code <> 0
