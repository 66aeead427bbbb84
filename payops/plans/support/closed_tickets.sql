-- The closed ticket rows of the summer that have an agent and a client.
-- uses: ticket_rows
SELECT *
FROM ticket_rows
WHERE created_at BETWEEN '2025-06-01' AND '2025-08-31'
  AND status_id = 4 AND assigned_to <> 0 AND client_text <> '0'
