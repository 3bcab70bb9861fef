SELECT group_id, priority, count(*) FILTER (was_resolved) AS eligible, count(*) FILTER (is_reopened) AS reopened,
    reopened / nullif(eligible, 0) AS reopen_rate
FROM {{live_tickets}}
GROUP BY group_id, priority
