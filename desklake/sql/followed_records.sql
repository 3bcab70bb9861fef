-- The records on the followed pages.
SELECT entity, response_id, export_id, page_no, complete,
    (generate_subscripts(elements, 1) - 1)::INTEGER AS pos, unnest(elements) AS record
FROM {{followed_pages}}
