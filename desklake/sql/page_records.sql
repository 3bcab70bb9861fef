-- Every record of every usable response.
SELECT entity, response_id, export_id, page_no, fetched_at,
    (generate_subscripts(elements, 1) - 1)::INTEGER AS pos, unnest(elements) AS record
FROM {{responses}}
