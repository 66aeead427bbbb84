-- The failure causes behind rejected tickets, ranked by frequency.
-- uses: closed_ticket_outcomes
SELECT failed_cause, count(*) AS ticket_count, rank() OVER (ORDER BY count(*) DESC) AS cause_rank
FROM closed_ticket_outcomes
WHERE failed_flg = 'reject' AND failed_cause IS NOT NULL
GROUP BY failed_cause
