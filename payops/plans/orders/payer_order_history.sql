-- The orders of payer 'guest' at client 'Amber Lanternworks', newest first.
-- uses: order_histories
SELECT * FROM order_histories WHERE payer_id = 'guest' AND client_name = 'Amber Lanternworks'
