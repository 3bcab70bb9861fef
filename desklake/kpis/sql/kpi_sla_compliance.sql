WITH cases AS (
    SELECT *,
        unnest(['reply', 'reply', 'resolution', 'resolution']) AS metric,
        unnest(['calendar', 'business', 'calendar', 'business']) AS clock,
        unnest([reply_target, reply_target, resolution_target, resolution_target]) AS target,
        unnest([reply, metric_set.reply_time_in_minutes.business,
                resolution, metric_set.full_resolution_time_in_minutes.business]) AS taken
    FROM {{live_tickets}}
), outcomes AS (
    SELECT priority, metric, clock,
        CASE WHEN metric_set IS NULL THEN 'unknown'
             WHEN taken <= target THEN 'met'
             WHEN taken > target THEN 'breached'
             WHEN is_resolved THEN 'unknown'
             WHEN clock = 'calendar' AND age_minutes > target THEN 'breached'
             ELSE 'pending' END AS outcome
    FROM cases
)
SELECT priority, metric, clock,
    count(*) FILTER (outcome = 'met') AS met, count(*) FILTER (outcome = 'breached') AS breached,
    count(*) FILTER (outcome = 'pending') AS pending, count(*) FILTER (outcome = 'unknown') AS unknown,
    met / nullif(met + breached, 0) AS compliance
FROM outcomes
GROUP BY priority, metric, clock
