WITH holds AS (
    SELECT assignee_id, updated_at AS since, until
    FROM (
        SELECT *, lead(updated_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY id ORDER BY updated_at) AS until
        FROM {{ticket_versions}}
    )
    WHERE assignee_id IS NOT NULL AND (status IS NULL OR lower(status) NOT IN ('solved', 'closed', 'deleted'))
), loads AS (
    SELECT m.assignee_id, m.since AS moment, count(*) AS held
    FROM (SELECT DISTINCT assignee_id, since FROM holds) m
    JOIN holds h ON h.assignee_id = m.assignee_id AND h.since <= m.since AND m.since < h.until
    GROUP BY ALL
)
SELECT assignee_id, held AS peak_tickets, moment AS peak_at,
    (SELECT count(*) FROM holds WHERE assignee_id = loads.assignee_id AND until = 'infinity') AS current_tickets
FROM loads
QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY held DESC, moment) = 1
