WITH versions AS (
    SELECT id, lower(status) AS state, updated_at,
        lead(updated_at, 1, TIMESTAMP '2020-04-01') OVER (PARTITION BY id ORDER BY updated_at) AS ended_at,
        row_number() OVER (PARTITION BY id ORDER BY updated_at)
            - row_number() OVER (PARTITION BY id, lower(status) ORDER BY updated_at) AS spell
    FROM {{ticket_versions}}
    WHERE updated_at < '2020-04-01'
), spells AS (
    SELECT id, state, min(updated_at) AS started_at, date_sub('second', min(updated_at), max(ended_at)) AS length
    FROM versions
    GROUP BY id, state, spell
)
SELECT id AS ticket_id, state AS status, count(*) AS spells, sum(length)::BIGINT AS total_seconds,
    max(length) AS longest_seconds, min(started_at) AS first_entered
FROM spells
GROUP BY id, state
