-- Payers with at least two invoices whose appeal was declined for a forged or reused receipt.
-- uses: latest_appeal_per_order
SELECT payer_id, count(*) FILTER (reason = 'Поддельный чек') AS forged,
       count(*) FILTER (reason = 'Повторный чек') AS reused,
       count(appeal_id) AS appealed, count(*) AS invoices,
       count(DISTINCT client_id) FILTER (reason IN ('Поддельный чек', 'Повторный чек')) AS clients
FROM invoice LEFT JOIN latest_appeal_per_order ON order_id = id
WHERE payer_id IS NOT NULL
GROUP BY payer_id
HAVING forged + reused >= 2
