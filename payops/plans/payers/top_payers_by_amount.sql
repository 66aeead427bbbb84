-- The ten payers who paid in most at each client and currency.
WITH totals AS (
    SELECT client_id, currency_id, payer_id, count(*) AS successes,
           sum(amount)::DECIMAL(28, 2) AS amount_success,
           (sum(sum(amount)) OVER (PARTITION BY client_id, currency_id))::DOUBLE AS turnover
    FROM invoice
    WHERE status_id = 2 AND amount > 0 AND payer_id IS NOT NULL AND client_id IS NOT NULL
      AND currency_id IS NOT NULL
    GROUP BY client_id, currency_id, payer_id
)
SELECT client_id, currency_id, (row_number() OVER ranking)::INT AS position, payer_id, successes,
       amount_success, amount_success::DOUBLE / turnover AS share,
       (sum(amount_success) OVER ranking)::DOUBLE / turnover AS cumulative_share
FROM totals
WINDOW ranking AS (PARTITION BY client_id, currency_id ORDER BY amount_success DESC, payer_id)
QUALIFY position <= 10
