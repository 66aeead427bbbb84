-- Each payer's group: everyone whom a chain of shared wallets reaches.
-- uses: wallet_uses
WITH RECURSIVE reached (payer_id, origin) AS (
    SELECT payer_id, payer_id FROM wallet_uses
    UNION
    SELECT other.payer_id, origin
    FROM reached JOIN wallet_uses USING (payer_id) JOIN wallet_uses other USING (wallet)
    WHERE origin < other.payer_id
), members AS (
    SELECT payer_id, min(origin) AS group_id FROM reached GROUP BY payer_id
), sizes AS (
    SELECT group_id, count(DISTINCT payer_id) AS group_payers,
           count(DISTINCT wallet) AS group_wallets
    FROM members JOIN wallet_uses USING (payer_id)
    GROUP BY group_id
)
SELECT payer_id, group_id, group_payers, group_wallets FROM members JOIN sizes USING (group_id)
