-- Invoices that follow an equal one of the same payer within five seconds.
SELECT id AS order_id, lag(id) OVER alike AS previous_id, payer_id, amount,
       (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) / 1e6 AS gap_seconds,
       coalesce(status_id = 2 AND lag(status_id) OVER alike = 2, false) AS paid_twice
FROM invoice
WHERE payer_id IS NOT NULL AND client_id IS NOT NULL AND currency_id IS NOT NULL
  AND amount IS NOT NULL AND created_at IS NOT NULL
WINDOW alike AS (PARTITION BY payer_id, client_id, currency_id, amount ORDER BY created_at, id)
QUALIFY gap_seconds <= 5
