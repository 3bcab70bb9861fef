-- Both files of every snapshot pair.
WITH texts AS (
    SELECT pair_id, 'tickets' AS entity, tickets_json AS text FROM snapshot_files
    UNION ALL
    SELECT pair_id, 'users', users_json FROM snapshot_files
)
SELECT * FROM {{strict_json}}
