-- The hand-overs between the engines that payouts have tried.
WITH listed AS (
    SELECT id, status_id, unnest(engine_ids) AS engine_id,
           generate_subscripts(engine_ids, 1) AS place
    FROM withdraw
), tries AS (
    SELECT *, lead(engine_id) OVER in_turn AS next_engine_id, row_number() OVER in_turn AS turn
    FROM listed
    WHERE engine_id IS NOT NULL
    WINDOW in_turn AS (PARTITION BY id ORDER BY place)
)
SELECT engine_id, next_engine_id, count(*) AS tries, count(*) FILTER (turn = 1) AS first_tries,
       count(DISTINCT id) AS payouts,
       count(DISTINCT id) FILTER (status_id = 4) AS successful_payouts,
       count(*) / sum(count(*)) OVER (PARTITION BY engine_id) AS share
FROM tries
GROUP BY engine_id, next_engine_id
