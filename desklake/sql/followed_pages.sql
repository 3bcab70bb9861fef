-- The pages reached by walking each export from page 0 until its last page or a gap.
WITH RECURSIVE chosen AS MATERIALIZED (
    SELECT * FROM {{responses}} WHERE usable
    QUALIFY row_number() OVER (PARTITION BY entity, export_id, page_no ORDER BY response_id) = 1
), walk AS (
    SELECT * FROM chosen WHERE page_no = 0
    UNION ALL
    SELECT chosen.* FROM walk JOIN chosen
        ON (chosen.entity, chosen.export_id, chosen.page_no) = (walk.entity, walk.export_id, walk.page_no + 1)
    WHERE NOT walk.is_last
)
SELECT *, bool_or(is_last) OVER (PARTITION BY entity, export_id) AS complete FROM walk
