-- The invoices that exist once the change log is applied.
WITH final AS (
    SELECT * FROM invoice_change
    WHERE op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY change_id DESC) = 1
)
SELECT id, payer_id, client_id, currency_id, status_id, engine_id, error_code, fail_cause, amount,
       created_at, NULL::BIGINT AS last_change_id
FROM invoice
WHERE id NOT IN (SELECT invoice_id FROM final)
UNION ALL
SELECT invoice_id, payer_id, client_id, currency_id, status_id, engine_id, error_code, fail_cause,
       amount, created_at, change_id
FROM final
WHERE op <> 'D'
