-- Ticket rows, repeats included, with the fields of their documents.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(ticket_info) THEN ticket_info END AS document FROM ticket
), members AS (
    SELECT *, list_reverse(json_keys(document)) AS names,
           list_reverse(json_extract_string(document, '$.*')) AS texts
    FROM documents
), fields AS (
    SELECT id AS ticket_id, status_id, assigned_to, created_at, document,
           texts[list_position(names, 'orderID')] AS order_text,
           texts[list_position(names, 'clientID')] AS client_text,
           texts[list_position(names, 'appealDeclineReasonID')] AS reason_text
    FROM members
)
SELECT *, reason_text IS NOT NULL AS is_rejected,
       CASE WHEN order_text <> '0' AND regexp_full_match(order_text, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(order_text AS BIGINT) END AS order_id
FROM fields
