WITH arrivals AS (
    SELECT DISTINCT id, seq, fetched_at, email, name, role, active FROM user_feed
), changes AS (
    SELECT * FROM arrivals
    QUALIFY (email, name, role, active)
        IS DISTINCT FROM lag((email, name, role, active)) OVER (PARTITION BY id ORDER BY seq)
)
SELECT id, (row_number() OVER life)::INTEGER AS version_no, fetched_at AS valid_from,
    lead(fetched_at) OVER life AS valid_to, lead(seq) OVER life IS NULL AS is_current, email, name, role, active
FROM changes
WINDOW life AS (PARTITION BY id ORDER BY seq)
