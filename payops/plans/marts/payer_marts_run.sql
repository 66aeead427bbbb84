-- What the two nightly tables hold after the run of 2025-09-15.
-- uses: top_payers_refresh, payer_info_refresh
SELECT 'top_payers' AS table_name, DATE '2025-09-15' AS run_date, count(*) AS row_count,
       count(DISTINCT payer_id) AS payer_count
FROM top_payers_refresh
UNION ALL
SELECT 'info_about_payers', DATE '2025-09-15', count(*), count(DISTINCT payer_id)
FROM payer_info_refresh
