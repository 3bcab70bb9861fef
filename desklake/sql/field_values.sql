-- Each of `records` with each of its entity's `fields`: the scalar `text` there, and that text as `clean`
-- if it fits the field's type.
SELECT records.* EXCLUDE (record), path, type,
    CASE WHEN json_type(record, '$.' || path) NOT IN ('OBJECT', 'ARRAY')
         THEN json_extract_string(record, '$.' || path) END AS text,
    CASE type
        WHEN 'string' THEN text
        WHEN 'boolean' THEN CASE WHEN text IN ('true', 'false', '1', '0') THEN text END
        WHEN 'int' THEN try_cast(regexp_extract(text, '^-?\d+$') AS INTEGER)::VARCHAR
        WHEN 'bigint' THEN try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT)::VARCHAR
        WHEN 'timestamp' THEN try_cast(regexp_extract(text,
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?$', 1
        ) AS TIMESTAMP)::VARCHAR
    END AS clean
FROM records JOIN fields ON fields.entity = records.entity
