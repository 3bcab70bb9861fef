WITH openings AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY requester_id ORDER BY created_at) AS pause
    FROM (SELECT DISTINCT id, requester_id, created_at FROM ticket_feed)
    WHERE requester_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY requester_id ORDER BY created_at) AS burst
    FROM openings
)
SELECT requester_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS openings
FROM numbered
GROUP BY requester_id, burst
HAVING count(*) >= 3
