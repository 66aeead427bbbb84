-- The 7-day tiles of 2025 through September 15, each with its first and last instant.
SELECT first_at::DATE AS window_start,
       least(window_start + 6, DATE '2025-09-15') AS window_end,
       first_at, window_end + TIME '23:59:59' AS last_at
FROM generate_series(DATE '2025-01-01', DATE '2025-09-15', INTERVAL 7 DAY) starts(first_at)
