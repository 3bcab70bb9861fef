WITH cases AS (
    SELECT f.*, unnest(['reply', 'resolution']) AS metric,
        unnest([metric_set.reply_time_in_minutes.calendar, metric_set.full_resolution_time_in_minutes.calendar])
            AS taken,
        unnest([coalesce(reply_target, 480), coalesce(resolution_target, 8640)]) AS target_minutes
    FROM ticket_feed f LEFT JOIN sla_targets s ON s.priority = lower(f.priority)
    WHERE metric_set IS NOT NULL AND lower(status) IS DISTINCT FROM 'deleted'
)
SELECT id AS ticket_id, metric, updated_at AS seen_at,
    coalesce(taken, CASE WHEN status IS NULL OR lower(status) NOT IN ('solved', 'closed')
                         THEN date_sub('minute', created_at, updated_at) END) AS actual_minutes,
    target_minutes
FROM cases
WHERE actual_minutes > target_minutes
QUALIFY row_number() OVER (PARTITION BY id, metric ORDER BY updated_at, seq) = 1
