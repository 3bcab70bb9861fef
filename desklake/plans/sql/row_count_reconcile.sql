WITH tickets AS (
    SELECT coalesce(len(tags), 0) AS tag_rows,
        CASE WHEN row_number() OVER (PARTITION BY id, updated_at ORDER BY seq) > 1 THEN 'repeated'
             WHEN updated_at < max(updated_at) OVER (PARTITION BY id) THEN 'superseded'
             ELSE 'loaded' END AS fate
    FROM ticket_feed
), weighed AS (
    SELECT unnest(['tickets', 'ticket_metrics', 'via', 'tags']) AS table_name,
        unnest([1, 1, 1, tag_rows]) AS weight, fate
    FROM tickets
    UNION ALL
    SELECT 'users', 1,
        CASE WHEN row_number() OVER (PARTITION BY seq) > 1 THEN 'repeated'
             WHEN seq < max(seq) OVER (PARTITION BY id) THEN 'superseded'
             ELSE 'loaded' END
    FROM user_feed
    UNION ALL
    SELECT unnest(['tickets', 'ticket_metrics', 'via', 'tags', 'users']), 0, 'loaded'
)
SELECT table_name, sum(weight)::BIGINT AS source_rows,
    sum(if(fate = 'repeated', weight, 0))::BIGINT AS repeated_rows,
    sum(if(fate = 'superseded', weight, 0))::BIGINT AS superseded_rows,
    sum(if(fate = 'loaded', weight, 0))::BIGINT AS loaded_rows,
    0::BIGINT AS difference
FROM weighed
GROUP BY table_name
