-- The days that the typed dates of each report request stand for.
WITH texts AS (
    SELECT start_date AS typed FROM report_request UNION SELECT end_date FROM report_request
), parts AS (
    SELECT typed, TRY_CAST(split_part(typed, '-', 1) AS INT) AS y,
           TRY_CAST(split_part(typed, '-', 2) AS INT) AS m,
           TRY_CAST(split_part(typed, '-', 3) AS INT) AS d
    FROM texts
    WHERE regexp_full_match(typed, ' *[0-9]+ *- *[0-9]+ *- *[0-9]+ *')
), days AS (
    SELECT typed,
           coalesce(CASE WHEN regexp_full_match(typed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                         THEN try(make_date(y, m, d)) END,
                    last_day(try(make_date(y, m, 1)))) AS day
    FROM parts
    WHERE y BETWEEN 1 AND 9999
)
SELECT id AS request_id, s.day AS start_day, e.day AS end_day,
       CASE WHEN s.day IS NULL OR e.day IS NULL THEN 'invalid'
            WHEN s.day > e.day THEN 'reversed' ELSE 'ok' END AS period_state,
       if(s.day <= e.day, ceil((e.day - s.day + 1) / 7), 0)::BIGINT AS tiles
FROM report_request
LEFT JOIN days s ON s.typed = start_date
LEFT JOIN days e ON e.typed = end_date
