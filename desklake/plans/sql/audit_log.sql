WITH delivered AS (
    SELECT 'tickets' AS table_name, run_id, id, updated_at FROM ticket_feed
    UNION ALL
    SELECT 'users', run_id, id, NULL FROM user_feed
), judged AS (
    SELECT *,
        EXISTS (FROM delivered e WHERE e.table_name = d.table_name AND e.id = d.id AND e.run_id < d.run_id) AS known,
        EXISTS (
            FROM delivered e WHERE e.id = d.id AND e.run_id < d.run_id AND e.updated_at >= d.updated_at
        ) AS stale
    FROM delivered d
)
SELECT run_id, table_name, count(*) AS rows_read,
    count(DISTINCT id) FILTER (NOT known) AS inserted,
    count(DISTINCT id) FILTER (known AND NOT stale) AS updated,
    rows_read - inserted - updated AS skipped,
    if(inserted + updated = 0, 'no_change', 'changed') AS outcome
FROM judged
GROUP BY run_id, table_name
