-- Each ticket once, with its fields and whether its order number could be read.
-- uses: ticket_rows
SELECT DISTINCT ticket_id,
       CASE WHEN document IS NULL THEN 'no_document'
            WHEN coalesce(order_text, '0') = '0' THEN 'no_order'
            WHEN order_id IS NULL THEN 'bad_order' ELSE 'ok' END AS parse_state,
       order_id, order_text AS raw_order_id, client_text AS client_id,
       reason_text AS decline_reason_id, is_rejected AS rejected, created_at
FROM ticket_rows
