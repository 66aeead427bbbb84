-- Each payout with its account's latest successful payin that is not after it.
-- uses: payouts
WITH paid AS (
    SELECT * FROM invoice
    WHERE status_id = 2 AND created_at IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY payer_id, client_id, currency_id, created_at)
)
SELECT o.id AS payout_id, o.payer_id, o.amount AS payout_amount, p.id AS payin_id,
       p.amount AS payin_amount,
       (epoch_us(o.created_at) - epoch_us(p.created_at)) / 1e6 AS gap_seconds
FROM payouts o
ASOF LEFT JOIN paid p ON p.payer_id = o.payer_id AND p.client_id = o.client_id
    AND p.currency_id = o.currency_id AND o.created_at >= p.created_at
WHERE o.payer_id IS NOT NULL AND o.client_id IS NOT NULL AND o.currency_id IS NOT NULL
  AND o.created_at IS NOT NULL
