-- The error codes of unsuccessful invoices, set against those of the dictionary.
WITH dictionary AS (
    SELECT error_code, first(label ORDER BY rule_no) AS label, count(*) AS rules
    FROM error_code_list
    GROUP BY error_code
), seen AS (
    SELECT error_code, count(*) AS invoices, count(DISTINCT client_id) AS clients,
           min(created_at) AS first_seen, max(created_at) AS last_seen
    FROM invoice
    WHERE status_id <> 2 AND error_code <> 0
    GROUP BY error_code
)
SELECT error_code, label, coalesce(rules, 0) AS rules, coalesce(invoices, 0) AS invoices,
       coalesce(clients, 0) AS clients, first_seen, last_seen,
       CASE WHEN label IS NULL THEN 'unmapped'
            WHEN seen.invoices IS NULL THEN 'unused' ELSE 'mapped' END AS coverage
FROM dictionary FULL JOIN seen USING (error_code)
