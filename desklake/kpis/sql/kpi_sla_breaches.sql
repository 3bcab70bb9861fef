WITH cases AS (
    SELECT *, unnest(['reply', 'resolution']) AS metric, unnest([reply, resolution]) AS taken,
        unnest([reply_target, resolution_target]) AS target_minutes
    FROM {{live_tickets}}
), breaches AS (
    SELECT id AS ticket_id, metric, priority, target_minutes, coalesce(taken, age_minutes) AS actual_minutes,
        actual_minutes - target_minutes AS minutes_over
    FROM cases
    WHERE taken > target_minutes
       OR (taken IS NULL AND metric_set IS NOT NULL AND NOT is_resolved AND age_minutes > target_minutes)
)
SELECT (row_number() OVER (ORDER BY minutes_over DESC, ticket_id, metric))::INTEGER AS rank_no, *
FROM breaches
QUALIFY rank_no <= 500
