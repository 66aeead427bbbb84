-- Each agent's closed tickets per month, beside the pooled rejection rate of the others.
-- uses: ticket_rows
WITH figures AS (
    SELECT date_trunc('month', created_at)::DATE AS month, assigned_to,
           count(DISTINCT ticket_id) AS tickets,
           count(DISTINCT ticket_id) FILTER (is_rejected) AS rejected,
           count(DISTINCT order_id) AS orders
    FROM ticket_rows
    WHERE created_at IS NOT NULL AND status_id = 4 AND assigned_to <> 0
    GROUP BY ALL
)
SELECT *, rejected / tickets AS reject_rate,
       (SELECT sum(o.rejected) / sum(o.tickets) FROM figures o
        WHERE o.month = f.month AND o.assigned_to <> f.assigned_to) AS others_reject_rate
FROM figures f
