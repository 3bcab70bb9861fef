WITH tickets AS {{live_tickets}}
SELECT i.problem_id, p.id IS NOT NULL AS problem_found, p.status AS problem_status,
    count(*) AS incidents, count(*) FILTER (NOT i.is_resolved) AS open_incidents,
    count(DISTINCT i.requester_id) AS requesters, count(DISTINCT i.organization_id) AS organizations,
    min(i.created_at) AS first_incident_at, max(i.created_at) AS last_incident_at,
    coalesce(sum(i.metric_set.requester_wait_time_in_minutes.calendar), 0)::BIGINT AS wait_minutes
FROM tickets i LEFT JOIN tickets p ON p.id = i.problem_id
WHERE i.problem_id IS NOT NULL
GROUP BY 1, 2, 3
