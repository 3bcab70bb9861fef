SELECT channel, count(*) AS tickets, count(*) / sum(count(*)) OVER () AS share,
    avg(reply) AS mean_reply, avg(resolution) AS mean_resolution,
    count(*) FILTER (coalesce(reply, waiting) > reply_target) AS reply_breaches,
    count(*) FILTER (coalesce(resolution, waiting) > resolution_target) AS resolution_breaches,
    count(*) FILTER (days_open = 0) AS age_0_1,
    count(*) FILTER (days_open BETWEEN 1 AND 2) AS age_1_3,
    count(*) FILTER (days_open BETWEEN 3 AND 6) AS age_3_7,
    count(*) FILTER (days_open BETWEEN 7 AND 29) AS age_7_30,
    count(*) FILTER (days_open >= 30) AS age_30_plus
FROM (
    SELECT *, CASE WHEN NOT is_resolved AND metric_set IS NOT NULL THEN age_minutes END AS waiting,
        CASE WHEN NOT is_resolved AND created_at <= '2020-04-01' THEN age_minutes // 1440 END AS days_open
    FROM {{live_tickets}}
)
GROUP BY channel
