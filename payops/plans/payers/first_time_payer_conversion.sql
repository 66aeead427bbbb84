-- Monthly conversion per client, apart for payers who had and had not paid there before.
WITH attempts AS (
    SELECT *, min(created_at) FILTER (status_id = 2) OVER (PARTITION BY payer_id, client_id)
                  AS first_paid_at
    FROM invoice
    WHERE payer_id IS NOT NULL AND client_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT client_id, date_trunc('month', created_at)::DATE AS month,
       if(first_paid_at < created_at, 'returning', 'first_time') AS traffic,
       count(*) AS invoices, count(engine_id) AS issued,
       count(*) FILTER (status_id = 2) AS successes, count(DISTINCT payer_id) AS payers,
       count(*) FILTER (status_id = 2) / count(*) AS success_rate
FROM attempts
GROUP BY ALL
