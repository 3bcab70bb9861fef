-- The current tickets that are not deleted, with the values that reports derive from them.
SELECT
    t.* REPLACE (lower(t.status) AS status, lower(t.priority) AS priority),
    lower(t.via.channel) AS channel,
    coalesce(lower(t.status) IN ('solved', 'closed'), false) AS is_resolved,
    CASE WHEN is_resolved THEN coalesce(t.metric_set.solved_at, t.updated_at) END AS resolved_at,
    date_trunc('month', t.created_at)::DATE AS month_start,
    date_sub('minute', t.created_at, TIMESTAMP '2020-04-01') AS age_minutes,
    t.metric_set.reply_time_in_minutes.calendar AS reply,
    t.metric_set.full_resolution_time_in_minutes.calendar AS resolution,
    coalesce(s.reply_target, 480) AS reply_target,
    coalesce(s.resolution_target, 8640) AS resolution_target,
    t.metric_set.reopens > 0 AS is_reopened,
    is_reopened OR (is_resolved AND t.metric_set.reopens IS NOT NULL) AS was_resolved
FROM {{current_tickets}} t
LEFT JOIN sla_targets s ON s.priority = lower(t.priority)
WHERE lower(t.status) IS DISTINCT FROM 'deleted'
