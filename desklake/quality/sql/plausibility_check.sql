WITH verdicts AS (
    SELECT id,
        created_at IS NULL AS no_creation_time,
        status IS NULL AS no_status,
        metric_set IS NULL AS no_metrics,
        updated_at < created_at AS updated_before_created,
        resolved_at < created_at AS resolved_before_created,
        is_resolved AND metric_set IS NOT NULL AND resolution IS NULL AS resolved_without_duration,
        metric_set.first_resolution_time_in_minutes.calendar > resolution AS first_resolution_after_full,
        list_bool_or([d.calendar < 0 OR d.business < 0 FOR d IN durations]) AS negative_duration,
        list_bool_or([d.business > d.calendar FOR d IN durations]) AS business_above_calendar
    FROM (
        SELECT *, [
            metric_set.reply_time_in_minutes, metric_set.first_resolution_time_in_minutes,
            metric_set.full_resolution_time_in_minutes, metric_set.agent_wait_time_in_minutes,
            metric_set.requester_wait_time_in_minutes, metric_set.on_hold_time_in_minutes
        ] AS durations
        FROM {{live_tickets}}
    )
)
SELECT finding, count(*) FILTER (found) AS tickets, count(*) FILTER (found) / count(*) AS share,
    min(id) FILTER (found) AS first_ticket_id
FROM verdicts UNPIVOT INCLUDE NULLS (found FOR finding IN (COLUMNS(* EXCLUDE (id))))
GROUP BY finding
