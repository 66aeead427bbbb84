-- Each client's five most frequent failure causes per month.
-- uses: invoice_failure_causes
WITH counts AS (
    SELECT client_id, date_trunc('month', created_at)::DATE AS month, failed_cause,
           count(*) AS invoices
    FROM invoice JOIN invoice_failure_causes ON id = order_id
    WHERE client_id IS NOT NULL AND created_at IS NOT NULL AND failed_cause <> 'not failed'
    GROUP BY ALL
)
SELECT client_id, month,
       (row_number() OVER (PARTITION BY client_id, month ORDER BY invoices DESC, failed_cause))::INT
           AS position,
       failed_cause, invoices,
       invoices / sum(invoices) OVER (PARTITION BY client_id, month) AS share
FROM counts
QUALIFY position <= 5
