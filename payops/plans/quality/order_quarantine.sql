-- The orders that have a problem, with all of their problems.
-- uses: named_orders, order_statuses
SELECT order_type, order_id,
       concat_ws(',',
           CASE WHEN coalesce(payer_id, '') = '' THEN 'no_payer' END,
           CASE WHEN client_name IS NULL THEN 'bad_client' END,
           CASE WHEN currency IS NULL THEN 'bad_currency' END,
           CASE WHEN s.status_id IS NULL THEN 'bad_status' END,
           CASE WHEN coalesce(amount, 0) <= 0 THEN 'bad_amount' END,
           CASE WHEN created_at IS NULL THEN 'no_time' END) AS problems
FROM named_orders LEFT JOIN order_statuses s USING (order_type, status_id)
WHERE problems <> ''
