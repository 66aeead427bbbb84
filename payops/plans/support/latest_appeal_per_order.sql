-- Each order id's current appeal, with the name of its decline reason.
WITH dated AS (
    SELECT order_id, id AS appeal_id, coalesce(updated_at, created_at) AS effective_at,
           decline_reason_id
    FROM appeal
    WHERE order_id IS NOT NULL
)
SELECT dated.*, display_name AS reason, count(*) OVER (PARTITION BY order_id) AS appeals
FROM dated LEFT JOIN appeal_decline_reason_list ON id = decline_reason_id
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY effective_at DESC NULLS FIRST, appeal_id DESC
) = 1
