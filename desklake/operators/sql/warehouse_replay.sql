WITH past AS (SELECT * FROM ticket_feed WHERE updated_at < '2019-10-01'),
actual AS (SELECT DISTINCT ON (id) * FROM past ORDER BY id, updated_at DESC, seq),
known AS (SELECT DISTINCT ON (id) * FROM past WHERE fetched_at < '2019-10-01' ORDER BY id, updated_at DESC, seq)
SELECT id, known.updated_at AS known_updated_at, lower(known.status) AS known_status,
    actual.updated_at AS actual_updated_at, lower(actual.status) AS actual_status,
    CASE WHEN known.updated_at IS NULL THEN 'missing'
         WHEN known.updated_at < actual.updated_at THEN 'stale'
         ELSE 'none' END AS correction
FROM actual LEFT JOIN known USING (id)
