-- Withdrawals with the payer and wallet of their documents. Of a repeated key the last counts.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(extra) THEN extra END AS document FROM withdraw
), payers AS (
    SELECT *, list_reverse(json_extract(document, '$.*'))
                  [list_position(list_reverse(json_keys(document)), 'payerInfo')] AS payer_info
    FROM documents
), fields AS (
    SELECT *, list_reverse(json_keys(payer_info)) AS names,
           list_reverse(json_extract_string(payer_info, '$.*')) AS texts
    FROM payers
)
SELECT * EXCLUDE (names, texts),
       texts[list_position(names, 'userID')] AS payer_id,
       texts[list_position(names, 'wallet')] AS wallet
FROM fields
