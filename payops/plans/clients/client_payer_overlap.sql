-- The paying payers that each two clients have in common.
WITH customers AS (
    SELECT payer_id, client_id, count(*) OVER (PARTITION BY client_id) AS payers
    FROM invoice
    WHERE status_id = 2 AND payer_id <> '' AND client_id IS NOT NULL
    GROUP BY payer_id, client_id
)
SELECT a.client_id AS client_a, b.client_id AS client_b, count(*) AS shared_payers,
       a.payers AS payers_a, b.payers AS payers_b,
       count(*) / (a.payers + b.payers - count(*)) AS jaccard
FROM customers a JOIN customers b ON a.payer_id = b.payer_id AND a.client_id < b.client_id
GROUP BY a.client_id, b.client_id, a.payers, b.payers
