-- Which of the orders with a ticket's number belongs to the client that the ticket names.
-- uses: ticket_rows
WITH fits AS (
    SELECT DISTINCT ticket_id, order_id, i.id IS NOT NULL OR w.id IS NOT NULL AS is_known,
           coalesce(client_text, '0') = '0' AS names_no_client,
           i.id IS NOT NULL AND (names_no_client OR i.client_id::VARCHAR = client_text) IS TRUE
               AS payin_fits,
           w.id IS NOT NULL AND (names_no_client OR w.client_id::VARCHAR = client_text) IS TRUE
               AS payout_fits
    FROM ticket_rows
    LEFT JOIN invoice i ON i.id = order_id
    LEFT JOIN withdraw w ON w.id = order_id
    WHERE order_id IS NOT NULL
)
SELECT ticket_id, order_id,
       CASE WHEN NOT is_known THEN 'unknown_order'
            WHEN payin_fits AND payout_fits THEN 'ambiguous'
            WHEN payin_fits THEN 'payin'
            WHEN payout_fits THEN 'payout'
            ELSE 'wrong_client' END AS resolution
FROM fits
