-- What each change did to its invoice.
WITH entries AS (
    SELECT DISTINCT * FROM invoice_change WHERE op IN ('I', 'U', 'D')
    UNION ALL BY NAME
    SELECT id AS invoice_id, 'I' AS op, * EXCLUDE (id) FROM invoice
), states AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY change_id NULLS FIRST) AS turn
    FROM entries
), compared AS (
    SELECT n.*, o.op IS NOT NULL AS existed, o.status_id AS old_status_id, o.amount AS old_amount,
           concat_ws(
               ',',
               if(o.payer_id IS DISTINCT FROM n.payer_id, 'payer_id', NULL),
               if(o.client_id IS DISTINCT FROM n.client_id, 'client_id', NULL),
               if(o.currency_id IS DISTINCT FROM n.currency_id, 'currency_id', NULL),
               if(o.status_id IS DISTINCT FROM n.status_id, 'status_id', NULL),
               if(o.engine_id IS DISTINCT FROM n.engine_id, 'engine_id', NULL),
               if(o.error_code IS DISTINCT FROM n.error_code, 'error_code', NULL),
               if(o.fail_cause IS DISTINCT FROM n.fail_cause, 'fail_cause', NULL),
               if(o.amount IS DISTINCT FROM n.amount, 'amount', NULL),
               if(o.created_at IS DISTINCT FROM n.created_at, 'created_at', NULL)
           ) AS differing
    FROM states n
    LEFT JOIN states o ON o.invoice_id = n.invoice_id AND o.turn = n.turn - 1 AND o.op <> 'D'
    WHERE n.change_id IS NOT NULL
)
SELECT change_id, invoice_id, op, changed_at,
       CASE WHEN op = 'D' THEN if(existed, 'deleted', 'still_absent')
            WHEN NOT existed THEN 'created'
            WHEN differing = '' THEN 'unchanged'
            ELSE 'altered' END AS effect,
       if(effect = 'altered', differing, NULL) AS changed_columns,
       old_status_id, if(op = 'D', NULL, status_id) AS new_status_id,
       old_amount, if(op = 'D', NULL, amount) AS new_amount,
       effect IN ('altered', 'deleted') AND old_status_id IS NOT DISTINCT FROM 2
           AS paid_invoice_touched
FROM compared
