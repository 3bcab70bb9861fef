SELECT group_id, g.name AS group_name, count(*) AS tickets,
    avg(metric_set.agent_wait_time_in_minutes.calendar) AS mean_agent_wait,
    avg(metric_set.requester_wait_time_in_minutes.calendar) AS mean_requester_wait,
    avg(metric_set.on_hold_time_in_minutes.calendar) AS mean_on_hold,
    avg(metric_set.replies) AS mean_replies,
    avg(metric_set.assignee_stations) AS mean_assignee_stations,
    avg(metric_set.group_stations) AS mean_group_stations
FROM {{live_tickets}} t LEFT JOIN support_groups g ON g.id = t.group_id
GROUP BY 1, 2
