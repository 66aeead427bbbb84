-- Each invoice's failure cause: of all the evidence that applies to it, the weightiest.
WITH phrases (turn, phrase, cause) AS (
    -- Phrases in failure messages and the causes that they stand for.
    VALUES (1, 'temporarily blocked for', 'Temporarily blocked for exceeded spam'),
           (2, 'requests limit exceeded', 'Requests limit exceeded'),
           (3, 'ip is in API blacklist', 'IP is in API Blacklist'),
           (4, 'suspicious request', 'Suspicious Request'),
           (5, 'primary traffic blocked', 'Primary traffic blocked'),
           (6, 'ip is in Form blacklist', 'IP is in Form Blacklist')
), evidence (id, tier, turn, cause) AS (
    SELECT id, 1, rule_no, label FROM invoice JOIN error_code_list USING (error_code)
    UNION ALL
    SELECT id, 2, turn, cause FROM invoice JOIN phrases ON contains(fail_cause, phrase)
    UNION ALL
    SELECT id, 3, 0, if(status_id = 5, 'No available engines', 'Internal Error') FROM invoice
    WHERE status_id IN (4, 5) AND error_code IS NULL AND fail_cause IS NULL
    UNION ALL
    SELECT id, 4, 0, 'Order Expired' FROM invoice WHERE error_code = 2009
    UNION ALL
    SELECT id, 5, 0, if(engine_id IS NULL AND status_id BETWEEN 3 AND 5, 'Unknown Reason',
                        'not failed')
    FROM invoice
), weightiest AS (
    SELECT id, first(cause ORDER BY tier, turn) AS cause FROM evidence GROUP BY id
)
SELECT id AS order_id, status_id, error_code, if(status_id <> 2, cause, NULL) AS failed_cause
FROM invoice JOIN weightiest USING (id)
