WITH RECURSIVE records AS MATERIALIZED {{page_records}},
nodes AS (
    SELECT entity, response_id, pos, fetched_at, NULL::VARCHAR AS path, record AS node FROM records
    UNION ALL
    SELECT entity, response_id, pos, fetched_at, concat_ws('.', path, member.key), member.value
    FROM (
        SELECT *, unnest(map_entries(node::MAP(VARCHAR, JSON))) AS member
        FROM nodes WHERE json_type(node) = 'OBJECT'
    )
)
SELECT entity, path, count(DISTINCT (response_id, pos)) AS present,
    count(DISTINCT (response_id, pos)) FILTER (json_type(node) <> 'NULL') AS non_null,
    min(fetched_at) AS first_seen,
    (SELECT count(*) FROM records WHERE entity = nodes.entity) AS records,
    count(*) OVER (PARTITION BY entity) AS column_count
FROM nodes
WHERE path IS NOT NULL AND json_type(node) IS DISTINCT FROM 'OBJECT'
GROUP BY entity, path
