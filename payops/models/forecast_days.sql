-- The clients and days that are forecast, with the actual count and the naive forecast.
-- uses: client_days
WITH wanted AS (
    SELECT DISTINCT client_id, unnest(range(14))::INT AS ahead
    FROM client_days
    WHERE created_day < DATE '2025-09-01'
)
SELECT w.client_id, DATE '2025-09-01' + ahead AS forecast_day,
       coalesce(later.invoices, 0) AS actual, coalesce(earlier.invoices, 0) AS baseline
FROM wanted w
LEFT JOIN client_days later
    ON later.client_id = w.client_id AND later.created_day = DATE '2025-09-01' + ahead
LEFT JOIN client_days earlier
    ON earlier.client_id = w.client_id AND earlier.created_day = DATE '2025-08-25' + ahead % 7
