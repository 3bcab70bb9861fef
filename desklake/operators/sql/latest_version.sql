SELECT * EXCLUDE (seq, run_id, fetched_at, tags, via, metric_set) REPLACE (
    url[:255] AS url, external_id[:255] AS external_id, type[:50] AS type, subject[:255] AS subject,
    raw_subject[:255] AS raw_subject, priority[:50] AS priority, status[:50] AS status,
    recipient[:255] AS recipient
)
FROM {{current_tickets}}
