SELECT tag, month_start, count(*) AS tickets, avg(resolution) AS mean_resolution,
    count(*) FILTER (is_reopened) / nullif(count(*) FILTER (was_resolved), 0) AS reopen_rate
FROM {{tagged_tickets}}
GROUP BY tag, month_start
