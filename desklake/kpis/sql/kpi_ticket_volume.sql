WITH tickets AS {{live_tickets}},
events AS (
    SELECT created_at AS moment, channel, 'created' AS event, is_resolved FROM tickets
    UNION ALL
    SELECT resolved_at, channel, 'resolved', is_resolved FROM tickets
)
SELECT date_trunc('week', moment)::DATE AS week_start, channel,
    count(*) FILTER (event = 'created') AS created, count(*) FILTER (event = 'resolved') AS resolved,
    count(*) FILTER (NOT is_resolved) AS still_open
FROM events
WHERE moment IS NOT NULL
GROUP BY ALL
