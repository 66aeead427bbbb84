-- What is stored of the daily client report for each day after one unbroken backfill.
-- uses: client_daily_appeals_export
SELECT day::DATE AS processing_day, count(processing_date) AS report_rows,
       coalesce(sum(orders_count), 0)::BIGINT AS orders_count,
       coalesce(sum(count_appeal), 0)::BIGINT AS count_appeal, 1 AS stored_by_run
FROM generate_series(DATE '2025-06-01', DATE '2025-08-31', INTERVAL 1 DAY) calendar(day)
LEFT JOIN client_daily_appeals_export ON processing_date::DATE = day
GROUP BY day
