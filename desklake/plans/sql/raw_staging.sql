SELECT entity, response_id, export_id, 'page-' || page_no || '.json' AS file_name, http_status,
    strlen(body) AS byte_count, sha256(body) AS checksum
FROM (SELECT 'tickets' AS entity, * FROM ticket_pages UNION ALL SELECT 'users', * FROM user_pages)
