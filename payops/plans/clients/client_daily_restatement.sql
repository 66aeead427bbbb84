-- The daily payin figures that the change log moves.
-- uses: current_invoices
WITH sides AS (
    SELECT true AS is_old, created_at, client_id, currency_id, status_id, amount FROM invoice
    UNION ALL
    SELECT false, created_at, client_id, currency_id, status_id, amount FROM current_invoices
), figures AS (
    SELECT created_at::DATE AS created_day, client_id, currency_id,
           count(*) FILTER (is_old) AS old_orders,
           count(*) FILTER (NOT is_old) AS new_orders,
           count(*) FILTER (is_old AND status_id = 2) AS old_successes,
           count(*) FILTER (NOT is_old AND status_id = 2) AS new_successes,
           coalesce(sum(amount) FILTER (is_old AND status_id = 2), 0)::DECIMAL(28, 2)
               AS old_amount,
           coalesce(sum(amount) FILTER (NOT is_old AND status_id = 2), 0)::DECIMAL(28, 2)
               AS new_amount
    FROM sides
    WHERE created_at IS NOT NULL AND client_id IS NOT NULL AND currency_id IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM figures
WHERE old_orders <> new_orders OR old_successes <> new_successes OR old_amount <> new_amount
