-- The same account after a backfill that stopped after 2025-07-15 and was resumed.
-- uses: client_daily_backfill
SELECT * REPLACE (if(processing_day <= '2025-07-15', 1, 2) AS stored_by_run)
FROM client_daily_backfill
