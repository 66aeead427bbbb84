-- Days on which a client's unissued share stands far above that of the 28 days before.
-- uses: client_days
WITH compared AS (
    SELECT d.client_id, d.created_day, d.invoices, d.unissued,
           sum(b.invoices)::BIGINT AS baseline_invoices,
           sum(b.unissued) / sum(b.invoices) AS baseline_rate
    FROM client_days d
    JOIN client_days b ON b.client_id = d.client_id
        AND b.created_day BETWEEN d.created_day - 28 AND d.created_day - 1
    GROUP BY ALL
)
SELECT *, (unissued / invoices - baseline_rate)
              / nullif(sqrt(baseline_rate * (1 - baseline_rate) / invoices), 0) AS z_score
FROM compared
WHERE invoices >= 5 AND baseline_invoices >= 20 AND z_score > 3.09
