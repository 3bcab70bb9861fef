SELECT channel, (isodow(created_at) - 1)::INTEGER AS weekday, hour(created_at)::INTEGER AS hour_of_day,
    count(*) AS tickets, count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM {{live_tickets}}
WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
