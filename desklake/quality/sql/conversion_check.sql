WITH records AS {{snapshot_records}},
fields AS {{loaded_fields}}
SELECT pair_id, entity, pos, path, type AS expected_type, text AS raw_value
FROM {{field_values}}
WHERE text IS NOT NULL AND clean IS NULL
