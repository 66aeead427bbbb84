-- How many of each source's JSON objects have each key, by the type of its last value.
-- uses: ticket_rows, payouts
WITH documents (source, id, document) AS (
    SELECT DISTINCT 'ticket_info', ticket_id, document FROM ticket_rows
    UNION ALL
    SELECT 'extra', id, document FROM payouts
    UNION ALL
    SELECT 'extra.payerInfo', id, payer_info::VARCHAR FROM payouts
), objects AS (
    SELECT source, id, json_keys(document) AS names, json_type(document, '$.*') AS types,
           count(*) OVER (PARTITION BY source) AS objects
    FROM documents
    WHERE json_type(document) = 'OBJECT'
), members AS (
    SELECT source, id, objects, unnest(names) AS json_key, unnest(types) AS type,
           generate_subscripts(names, 1) AS place
    FROM objects
), last_members AS (
    SELECT source, objects, json_key, lower(arg_max(type, place)) AS type
    FROM members
    GROUP BY source, id, objects, json_key
)
SELECT source, json_key,
       CASE WHEN type = 'varchar' THEN 'string'
            WHEN type IN ('boolean', 'null', 'array', 'object') THEN type
            ELSE 'number' END AS value_type,
       count(*) AS documents, count(*) / max(objects) AS share
FROM last_members
GROUP BY ALL
