-- The shortest chain of shared wallets from each payer to a payer with a forged receipt.
-- uses: wallet_uses, latest_appeal_per_order
WITH RECURSIVE reached (payer_id, hops, nearest_source) USING KEY (payer_id) AS (
    SELECT DISTINCT payer_id, 0, payer_id
    FROM invoice JOIN latest_appeal_per_order ON order_id = id
    WHERE reason = 'Поддельный чек' AND payer_id <> ''
    UNION ALL
    SELECT other.payer_id, min(hops) + 1, min(nearest_source)
    FROM reached JOIN wallet_uses USING (payer_id) JOIN wallet_uses other USING (wallet)
    WHERE other.payer_id NOT IN (SELECT payer_id FROM recurring.reached)
    GROUP BY other.payer_id
)
SELECT * FROM reached
