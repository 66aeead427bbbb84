-- The latest tickets that fall in 2025 through September 15.
-- uses: latest_tickets
SELECT order_id, ticket_id, is_rejected AS has_decline_reason, created_at
FROM latest_tickets
WHERE created_at BETWEEN '2025-01-01' AND '2025-09-15 23:59:59'
