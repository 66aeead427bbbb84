-- The tickets raised within 72 hours of their invoice.
-- uses: ticket_rows
SELECT DISTINCT ticket_id, order_id, payer_id, client_id, amount, is_rejected AS rejected,
       (epoch_us(t.created_at) - epoch_us(i.created_at)) / 1e6 AS delay_seconds
FROM ticket_rows t JOIN invoice i ON i.id = order_id
WHERE t.created_at BETWEEN i.created_at AND i.created_at + INTERVAL 72 HOUR
