WITH documents AS {{snapshot_documents}},
records AS (
    SELECT pair_id, entity, pos, record, coalesce(json_array_length(record, '$.tags'), 0) AS tags
    FROM (
        SELECT *, generate_subscripts(elements, 1) AS pos, unnest(elements) AS record
        FROM (
            SELECT pair_id, entity,
                CASE json_type(document) WHEN 'ARRAY' THEN json_extract(document, '$[*]')
                                         WHEN 'OBJECT' THEN [document::JSON] END AS elements
            FROM documents
        )
    )
),
fields AS {{loaded_fields}},
typed AS (
    SELECT pair_id, entity, pos, tags, malformed, v['id']::BIGINT AS id, v['updated_at']::TIMESTAMP AS updated_at
    FROM {{typed_records}}
),
outcomes AS (
    SELECT pair_id,
        CASE WHEN pair_id IN (SELECT pair_id FROM documents WHERE document IS NULL) THEN 'invalid_json'
             WHEN pair_id IN (SELECT pair_id FROM typed WHERE malformed) THEN 'bad_value'
             WHEN pair_id IN (
                 SELECT pair_id FROM typed GROUP BY pair_id, entity, id
                 HAVING id IS NULL OR (entity = 'users' AND count(*) > 1)
             ) THEN 'bad_key'
             ELSE 'loaded' END AS outcome
    FROM snapshot_files
),
kept AS (
    SELECT pair_id, entity, tags FROM typed JOIN outcomes USING (pair_id)
    WHERE outcome = 'loaded'
    QUALIFY row_number() OVER (
        PARTITION BY entity, id
        ORDER BY updated_at DESC NULLS LAST, CASE entity WHEN 'users' THEN -pair_id ELSE pair_id END, pos
    ) = 1
)
SELECT pair_id, outcome,
    count(*) FILTER (entity = 'tickets') AS ticket_rows,
    count(*) FILTER (entity = 'tickets') AS metric_rows,
    coalesce(sum(tags) FILTER (entity = 'tickets'), 0)::BIGINT AS tag_rows,
    count(*) FILTER (entity = 'tickets') AS via_rows,
    count(*) FILTER (entity = 'users') AS user_rows
FROM outcomes LEFT JOIN kept USING (pair_id)
GROUP BY ALL
