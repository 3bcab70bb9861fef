SELECT group_id, measure, clock, count(taken) AS measured, avg(taken) AS mean_minutes,
    quantile_cont(taken, 0.5) AS median_minutes, quantile_cont(taken, 0.9) AS p90_minutes
FROM (
    SELECT *, unnest(['calendar', 'business']) AS clock, unnest([clocks.calendar, clocks.business]) AS taken
    FROM (
        SELECT group_id, unnest(['first', 'full']) AS measure,
            unnest([metric_set.first_resolution_time_in_minutes, metric_set.full_resolution_time_in_minutes])
                AS clocks
        FROM {{live_tickets}}
    )
)
GROUP BY ALL
