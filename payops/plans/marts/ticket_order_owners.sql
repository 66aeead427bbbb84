-- The payer groups of the orders whose latest ticket is from the year to date.
-- uses: named_orders, latest_ticket_per_order
SELECT order_id, payer_id, currency, client_name, order_type
FROM named_orders
JOIN latest_ticket_per_order USING (order_id)
WHERE is_listed
