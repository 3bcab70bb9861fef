SELECT group_id, channel, count(*) AS tickets, count(*) FILTER (NOT is_resolved) AS open_tickets,
    count(*) FILTER (is_resolved) AS resolved, count(*) FILTER (is_reopened) AS reopened,
    avg(reply) AS mean_reply, avg(resolution) AS mean_resolution
FROM {{live_tickets}}
GROUP BY group_id, channel
