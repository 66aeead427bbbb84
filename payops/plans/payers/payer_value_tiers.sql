-- Each paying payer's scores, from the share of the currency's payers who are strictly worse.
WITH payers AS (
    SELECT currency_id, payer_id,
           (DATE '2025-09-15' - max(created_at)::DATE)::INT AS days_since_last,
           count(*) AS successes, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount_success,
           count(*) OVER (PARTITION BY currency_id) AS n
    FROM invoice
    WHERE status_id = 2 AND payer_id IS NOT NULL AND currency_id IS NOT NULL
      AND created_at < '2025-09-16'
    GROUP BY currency_id, payer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (peers ORDER BY days_since_last DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (peers ORDER BY successes) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (peers ORDER BY amount_success) - 1) // n)::INT AS amount_score
FROM payers
WINDOW peers AS (PARTITION BY currency_id)
