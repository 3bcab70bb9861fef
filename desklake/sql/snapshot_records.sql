-- The elements of every snapshot file that is a JSON array.
SELECT pair_id, entity, (generate_subscripts(elements, 1) - 1)::INTEGER AS pos, unnest(elements) AS record
FROM (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS elements
    FROM {{snapshot_documents}}
)
