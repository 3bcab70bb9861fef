WITH answered AS (
    SELECT group_id, created_at::DATE AS created_on, reply <= reply_target AS in_time
    FROM {{live_tickets}}
    WHERE created_at IS NOT NULL AND reply IS NOT NULL
)
SELECT d.group_id, d.created_on AS report_date, count(*) AS measured, count(*) FILTER (in_time) AS met,
    met / measured AS compliance
FROM (SELECT DISTINCT group_id, created_on FROM answered) d
JOIN answered a
    ON a.group_id IS NOT DISTINCT FROM d.group_id AND a.created_on BETWEEN d.created_on - 27 AND d.created_on
GROUP BY 1, 2
