-- Each invoice with its payer's attempts and failures in the time leading up to it.
WITH timed AS (
    SELECT *, epoch_us(created_at) AS micros
    FROM invoice
    WHERE payer_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT id AS order_id, payer_id, created_at, count(*) OVER ten_minutes AS attempts_10m,
       count(*) OVER one_day AS attempts_24h,
       count(*) FILTER (status_id IN (3, 4, 5)) OVER one_day AS failures_24h
FROM timed
WINDOW ten_minutes AS (PARTITION BY payer_id ORDER BY micros RANGE 599999999 PRECEDING),
       one_day AS (PARTITION BY payer_id ORDER BY micros RANGE 86399999999 PRECEDING)
