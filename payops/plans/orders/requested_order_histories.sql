-- The order history of each payer and client that some request asks for.
-- uses: order_histories
SELECT * FROM order_histories SEMI JOIN report_request USING (payer_id, client_name)
