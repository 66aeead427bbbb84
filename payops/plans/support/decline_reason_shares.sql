-- Each client's appealed orders by the decline reason of their current appeal.
-- uses: named_orders, latest_appeal_per_order
SELECT client_id, order_type, decline_reason_id, reason, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY client_id, order_type) AS share
FROM named_orders JOIN latest_appeal_per_order USING (order_id)
WHERE client_id IS NOT NULL
GROUP BY client_id, order_type, decline_reason_id, reason
