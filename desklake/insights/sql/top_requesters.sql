SELECT month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, requester_id))::INTEGER AS rank_no,
    requester_id, u.name AS requester_name, count(*) AS tickets,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
FROM {{live_tickets}} t LEFT JOIN {{current_users}} u ON u.id = t.requester_id
WHERE requester_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY month_start, requester_id, u.name
QUALIFY rank_no <= 10
