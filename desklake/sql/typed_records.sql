-- Each of `records` with a map `v` from the paths of `fields` to their clean text.
SELECT * EXCLUDE (path, type, text, clean),
    map_from_entries(list((path, clean))) AS v,
    bool_or(text IS NOT NULL AND clean IS NULL) AS malformed
FROM {{field_values}}
GROUP BY ALL
