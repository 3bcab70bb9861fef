SELECT month_start, priority, clock, count(taken) AS measured, avg(taken) AS mean_minutes,
    quantile_cont(taken, 0.5) AS median_minutes, quantile_cont(taken, 0.9) AS p90_minutes
FROM (
    SELECT *, unnest(['calendar', 'business']) AS clock,
        unnest([reply, metric_set.reply_time_in_minutes.business]) AS taken
    FROM {{live_tickets}}
)
GROUP BY ALL
