SELECT id, (row_number() OVER life)::INTEGER AS version_no, updated_at AS valid_from,
    lead(updated_at) OVER life AS valid_to, lead(updated_at) OVER life IS NULL AS is_current,
    status, priority, assignee_id, group_id
FROM {{ticket_versions}}
WINDOW life AS (PARTITION BY id ORDER BY updated_at)
