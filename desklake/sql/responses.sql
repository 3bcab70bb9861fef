-- Every landed response, with its records if it is usable.
WITH texts AS (
    SELECT 'tickets' AS entity, * EXCLUDE (body), body AS text FROM ticket_pages
    UNION ALL
    SELECT 'users', * EXCLUDE (body), body FROM user_pages
)
SELECT * EXCLUDE (document),
    coalesce(http_status = 200 AND json_type(document, '$.' || entity) = 'ARRAY', false) AS usable,
    coalesce(CASE entity WHEN 'tickets' THEN json_extract(document, '$.end_of_stream')::VARCHAR = 'true'
                         ELSE json_extract(document, '$.meta.has_more')::VARCHAR = 'false' END, false) AS is_last,
    CASE WHEN usable THEN json_extract(json_extract(document, '$.' || entity), '$[*]') END AS elements
FROM {{strict_json}}
