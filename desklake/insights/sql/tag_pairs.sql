WITH tagged AS (SELECT id, tag, count(*) OVER (PARTITION BY tag) AS carriers FROM {{tagged_tickets}})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tickets, a.carriers AS tickets_a, b.carriers AS tickets_b,
    count(*) * (SELECT count(*) FROM {{live_tickets}}) / (a.carriers * b.carriers) AS lift
FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.carriers, b.carriers
HAVING count(*) >= 3
