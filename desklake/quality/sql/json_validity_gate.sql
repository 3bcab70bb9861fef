SELECT pair_id,
    bool_and(document IS NOT NULL) FILTER (entity = 'tickets') AS tickets_valid,
    bool_and(document IS NOT NULL) FILTER (entity = 'users') AS users_valid,
    bool_and(document IS NOT NULL) AS load_allowed
FROM {{snapshot_documents}}
GROUP BY pair_id
