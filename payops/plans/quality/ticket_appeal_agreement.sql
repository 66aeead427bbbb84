-- How each order's latest ticket compares with its current appeal.
-- uses: latest_tickets, latest_appeal_per_order
SELECT order_id, ticket_id, appeal_id,
       CASE WHEN appeal_id IS NULL THEN 'ticket_only'
            WHEN ticket_id IS NULL THEN 'appeal_only'
            WHEN NOT is_rejected AND decline_reason_id IS NULL THEN 'both_accepted'
            WHEN NOT is_rejected OR decline_reason_id IS NULL THEN 'outcome_differs'
            WHEN reason_text = decline_reason_id::VARCHAR THEN 'same_reason'
            ELSE 'reason_differs' END AS agreement
FROM latest_tickets FULL JOIN latest_appeal_per_order USING (order_id)
