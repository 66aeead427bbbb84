-- The appeals that the appeal model scores, with their outcome.
-- uses: latest_appeal_per_order
SELECT id AS appeal_id, order_id, (decline_reason_id IS NOT NULL)::INT AS label
FROM appeal
WHERE id IN (SELECT appeal_id FROM latest_appeal_per_order)
  AND order_id IN (SELECT id FROM invoice)
  AND created_at >= DATE '2025-07-01'
