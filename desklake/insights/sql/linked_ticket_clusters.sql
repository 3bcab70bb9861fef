WITH RECURSIVE tickets AS {{current_tickets}},
links AS (
    SELECT * FROM (SELECT id, unnest([problem_id, via.source."from".ticket_id]) AS other FROM tickets)
    WHERE other IN (SELECT id FROM tickets)
), edges AS (
    SELECT id, other FROM links UNION SELECT other, id FROM links
), reach AS (
    SELECT id AS origin, id FROM tickets
    UNION
    SELECT origin, other FROM reach JOIN edges USING (id) WHERE other > origin
)
SELECT id AS ticket_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY id
