WITH records AS (SELECT * FROM {{followed_records}} WHERE entity = 'tickets' AND complete),
fields AS {{loaded_fields}},
tickets AS (
    SELECT lower(v['status'][:50]) AS status, lower(v['via.channel'][:50]) AS channel,
        v['metric_set.reply_time_in_minutes.calendar']::INTEGER AS reply,
        v['metric_set.full_resolution_time_in_minutes.calendar']::INTEGER AS resolution
    FROM {{typed_records}}
    WHERE NOT malformed AND v['id'] IS NOT NULL AND v['updated_at'] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY v['id'] ORDER BY v['updated_at']::TIMESTAMP DESC, response_id, pos) = 1
)
SELECT channel, count(*) AS tickets, count(*) FILTER (status IN ('solved', 'closed')) AS resolved,
    avg(reply) AS mean_reply, avg(resolution) AS mean_resolution
FROM tickets
WHERE status IS DISTINCT FROM 'deleted'
GROUP BY channel
