WITH records AS (SELECT * REPLACE (json_extract(record, '$.metric_set') AS record) FROM {{snapshot_records}}),
fields AS (SELECT * REPLACE (replace(path, 'metric_set.', '') AS path) FROM {{loaded_fields}} WHERE part = 'metrics')
SELECT pair_id, pos,
    v['agent_wait_time_in_minutes.business']::INTEGER AS agent_wait_time_in_minutes_business,
    v['agent_wait_time_in_minutes.calendar']::INTEGER AS agent_wait_time_in_minutes_calendar,
    v['assigned_at']::TIMESTAMP AS assigned_at,
    v['assignee_stations']::INTEGER AS assignee_stations,
    v['assignee_updated_at']::TIMESTAMP AS assignee_updated_at,
    v['first_resolution_time_in_minutes.business']::INTEGER AS first_resolution_time_business,
    v['first_resolution_time_in_minutes.calendar']::INTEGER AS first_resolution_time_calendar,
    v['full_resolution_time_in_minutes.business']::INTEGER AS full_resolution_time_business,
    v['full_resolution_time_in_minutes.calendar']::INTEGER AS full_resolution_time_calendar,
    v['group_stations']::INTEGER AS group_stations,
    v['initially_assigned_at']::TIMESTAMP AS initially_assigned_at,
    v['latest_comment_added_at']::TIMESTAMP AS latest_comment_added_at,
    v['on_hold_time_in_minutes.business']::INTEGER AS on_hold_time_business,
    v['on_hold_time_in_minutes.calendar']::INTEGER AS on_hold_time_calendar,
    v['reopens']::INTEGER AS reopens,
    v['replies']::INTEGER AS replies,
    v['reply_time_in_minutes.business']::INTEGER AS reply_time_in_minutes_business,
    v['reply_time_in_minutes.calendar']::INTEGER AS reply_time_in_minutes_calendar,
    v['requester_updated_at']::TIMESTAMP AS requester_updated_at,
    v['requester_wait_time_in_minutes.business']::INTEGER AS requester_wait_time_business,
    v['requester_wait_time_in_minutes.calendar']::INTEGER AS requester_wait_time_calendar,
    v['solved_at']::TIMESTAMP AS solved_at,
    v['status_updated_at']::TIMESTAMP AS status_updated_at,
    v['ticket_id']::BIGINT AS ticket_id,
    v['created_at']::TIMESTAMP AS created_at,
    v['updated_at']::TIMESTAMP AS updated_at,
    v['url'][:255] AS url
FROM {{typed_records}}
WHERE NOT malformed
