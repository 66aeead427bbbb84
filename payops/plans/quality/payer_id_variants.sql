-- The payer ids that equal another but for case, outer spaces or leading zeros.
-- uses: named_orders
WITH counts AS (
    SELECT payer_id, count(*) AS orders FROM named_orders WHERE payer_id IS NOT NULL GROUP BY ALL
)
SELECT *, first_value(payer_id) OVER (alike ORDER BY orders DESC, payer_id) AS usual_id,
       count(*) OVER alike AS spellings
FROM counts
WINDOW alike AS (PARTITION BY regexp_replace(lower(trim(payer_id, ' ')), '^0+([0-9]+)$', '\1'))
QUALIFY spellings > 1
