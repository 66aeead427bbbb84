-- Each account's monthly payins, from last month's amount to this month's by kind of payer.
WITH paid AS (
    SELECT client_id, currency_id, payer_id, date_trunc('month', created_at)::DATE AS paid_in,
           coalesce(sum(amount), 0) AS amount
    FROM invoice
    WHERE status_id = 2 AND client_id IS NOT NULL AND currency_id IS NOT NULL
      AND created_at IS NOT NULL
    GROUP BY ALL
), accounts AS (
    SELECT client_id, currency_id, min(paid_in) AS opened FROM paid GROUP BY ALL
), months AS (
    SELECT client_id, currency_id,
           unnest(generate_series(opened, (SELECT max(paid_in) FROM paid), INTERVAL 1 MONTH))::DATE
               AS month
    FROM accounts
), payers AS (
    SELECT client_id, currency_id, month, payer_id, min(paid_in) AS since,
           sum(amount) FILTER (paid_in = month) AS present,
           sum(amount) FILTER (paid_in = month - INTERVAL 1 MONTH) AS past
    FROM months JOIN paid USING (client_id, currency_id)
    GROUP BY ALL
), bridge AS (
    SELECT client_id, currency_id, month, sum(past) AS previous_amount,
           sum(present) FILTER (since = month) AS new_amount,
           sum(present) FILTER (since < month AND past IS NULL) AS returned_amount,
           sum(present - past) AS continuing_change,
           sum(past) FILTER (present IS NULL) AS lost_amount, sum(present) AS amount
    FROM payers
    GROUP BY ALL
)
SELECT client_id, currency_id, month, coalesce(COLUMNS('amount|change'), 0)::DECIMAL(28, 2)
FROM bridge
