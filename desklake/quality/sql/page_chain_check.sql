WITH exports AS (
    SELECT entity, export_id, count(*) AS responses, count(*) FILTER (http_status = 429) AS throttled,
        coalesce(list(DISTINCT page_no) FILTER (usable AND page_no >= 0), []) AS pages,
        min(page_no) FILTER (ends_export) AS final_page
    FROM (
        SELECT *, usable AND page_no >= 0 AND is_last
            AND response_id = min(response_id) FILTER (usable) OVER (PARTITION BY entity, export_id, page_no)
            AS ends_export
        FROM {{responses}}
    )
    GROUP BY entity, export_id
)
SELECT entity, export_id, responses, throttled, len(pages) AS usable_pages,
    list_min([n FOR n IN range(len(pages) + 1) IF NOT list_contains(pages, n)])::INTEGER AS first_absent_page,
    final_page, coalesce(final_page < first_absent_page, false) AS complete
FROM exports
