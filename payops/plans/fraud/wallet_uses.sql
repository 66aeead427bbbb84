-- Which payer has been paid out to which wallet.
-- uses: payouts
SELECT DISTINCT payer_id, wallet FROM payouts WHERE payer_id <> '' AND wallet <> ''
