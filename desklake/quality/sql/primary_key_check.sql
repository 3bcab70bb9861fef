WITH records AS {{snapshot_records}},
fields AS (SELECT * FROM {{loaded_fields}} WHERE path = 'id')
SELECT entity, clean::BIGINT AS id, if(clean IS NULL, 'null_key', 'repeated_key') AS violation,
    count(*) AS records, count(DISTINCT pair_id) AS pairs, min(pair_id) AS first_pair_id
FROM {{field_values}}
GROUP BY entity, clean
HAVING clean IS NULL OR count(*) > 1
