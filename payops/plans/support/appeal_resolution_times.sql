-- The mean and exact percentiles of the time that appeals take, per month and decline reason.
WITH durations AS (
    SELECT date_trunc('month', created_at)::DATE AS month, decline_reason_id, count(*) AS appeals,
           list_sort(list((epoch_us(updated_at) - epoch_us(created_at)) / 1e6)
                     FILTER (updated_at >= created_at)) AS sorted
    FROM appeal
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT month, decline_reason_id, appeals, coalesce(len(sorted), 0) AS decided,
       list_avg(sorted) AS mean_seconds,
       sorted[(50 * decided + 99) // 100] AS p50_seconds,
       sorted[(90 * decided + 99) // 100] AS p90_seconds,
       sorted[(99 * decided + 99) // 100] AS p99_seconds
FROM durations
