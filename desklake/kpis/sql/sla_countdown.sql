SELECT id AS ticket_id, metric, group_id, assignee_id, target_minutes, target_minutes - age_minutes AS minutes_left
FROM (
    SELECT *, unnest(['reply', 'resolution']) AS metric, unnest([reply, resolution]) AS taken,
        unnest([reply_target, resolution_target]) AS target_minutes
    FROM {{live_tickets}}
)
WHERE NOT is_resolved AND metric_set IS NOT NULL AND taken IS NULL
  AND created_at <= '2020-04-01' AND age_minutes <= target_minutes
