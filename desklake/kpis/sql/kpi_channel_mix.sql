SELECT channel, count(*) AS tickets, count(*) / sum(count(*)) OVER () AS share,
    count(*) FILTER (is_resolved) AS resolved, avg(reply) AS mean_reply, avg(resolution) AS mean_resolution
FROM {{live_tickets}}
GROUP BY channel
