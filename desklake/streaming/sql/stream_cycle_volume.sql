SELECT time_bucket(INTERVAL 45 MINUTE, updated_at) AS window_start, lower(via.channel) AS channel,
    count(DISTINCT (id, updated_at)) AS changes, count(DISTINCT id) AS tickets
FROM ticket_feed
GROUP BY ALL
