WITH records AS {{snapshot_records}},
fields AS (SELECT 'tickets' AS entity, 'id' AS path, 'bigint' AS type),
tags AS (
    SELECT pair_id, entity, pos, generate_subscripts(elements, 1) - 1 AS tag_pos, unnest(elements) AS element
    FROM (SELECT *, json_extract(record, '$.tags[*]') AS elements FROM records)
)
SELECT pair_id, pos, tag_pos::INTEGER AS tag_pos, v['id']::BIGINT AS ticket_id,
    CASE WHEN json_type(element) NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(element, '$')[:255] END AS tag
FROM {{typed_records}} JOIN tags USING (pair_id, entity, pos)
WHERE NOT malformed
