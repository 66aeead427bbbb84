-- All orders by the reason why the payer dashboard does or does not report them.
-- uses: named_orders, year_tiles, top_payers_refresh
WITH sifted AS (
    SELECT o.*,
           CASE WHEN created_at IS NULL
                  OR created_at::DATE NOT BETWEEN '2025-01-01' AND '2025-09-15'
                    THEN 'outside_period'
                WHEN window_start IS NULL THEN 'tile_gap'
                WHEN o.payer_id IS NULL THEN 'no_payer'
                WHEN currency IS NULL OR client_name IS NULL THEN 'no_name'
                WHEN active.payer_id IS NULL THEN 'inactive_payer' END AS dropped_as
    FROM named_orders o
    LEFT JOIN year_tiles ON created_at BETWEEN first_at AND last_at
    LEFT JOIN top_payers_refresh active ON active.payer_id = o.payer_id
), fated AS (
    SELECT *, coalesce(dropped_as, if(bool_or(is_success) OVER peers, 'reported', 'no_success'))
                  AS fate
    FROM sifted
    WINDOW peers AS (PARTITION BY dropped_as, payer_id, currency, client_name, order_type)
)
SELECT order_type, currency_id, fate, count(*) AS orders,
       count(*) FILTER (is_success) AS successes,
       coalesce(sum(amount) FILTER (is_success), 0)::DECIMAL(28, 2) AS amount_success
FROM fated
GROUP BY ALL
