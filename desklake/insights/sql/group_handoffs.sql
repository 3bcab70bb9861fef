WITH stays AS (
    SELECT id, group_id, min(updated_at) AS arrived_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at)
            - row_number() OVER (PARTITION BY id, group_id ORDER BY updated_at) AS stay
        FROM {{ticket_versions}}
        WHERE group_id IS NOT NULL
    )
    GROUP BY id, group_id, stay
), handoffs AS (
    SELECT id, lag(group_id) OVER life AS from_group_id, group_id AS to_group_id,
        (epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER life)) / 60e6 AS held,
        EXISTS (FROM stays e WHERE e.id = s.id AND e.group_id = s.group_id AND e.arrived_at < s.arrived_at) AS back
    FROM stays s
    WINDOW life AS (PARTITION BY id ORDER BY arrived_at)
)
SELECT from_group_id, to_group_id, count(*) AS handoffs, count(DISTINCT id) AS tickets,
    count(*) FILTER (back) AS bounces, avg(held) AS mean_held_minutes
FROM handoffs
WHERE from_group_id IS NOT NULL
GROUP BY ALL
