-- Both payer tables, as a reader finds them after a delivery.
-- uses: top_payers_refresh, payer_info_refresh
SELECT 'info_about_payers' AS table_name, * FROM payer_info_refresh
UNION ALL BY NAME
SELECT 'top_payers' AS table_name, * FROM top_payers_refresh
