SELECT id AS ticket_id, field, missing_id
FROM (
    SELECT id, requester_id, submitter_id, assignee_id, group_id, problem_id,
        via.source."from".ticket_id AS source_ticket_id
    FROM {{current_tickets}}
) UNPIVOT (missing_id FOR field IN (requester_id, submitter_id, assignee_id, group_id, problem_id, source_ticket_id))
WHERE CASE WHEN field = 'group_id' THEN missing_id NOT IN (SELECT id FROM support_groups)
           WHEN field IN ('problem_id', 'source_ticket_id') THEN missing_id NOT IN (SELECT id FROM ticket_feed)
           ELSE missing_id NOT IN (SELECT id FROM user_feed) END
