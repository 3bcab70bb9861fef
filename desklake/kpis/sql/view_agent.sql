SELECT assignee_id, count(*) AS handled, count(*) FILTER (is_resolved) AS closed,
    avg(reply) AS mean_reply, median(reply) AS median_reply,
    count(*) FILTER (is_reopened) / nullif(count(*) FILTER (was_resolved), 0) AS reopen_rate,
    count(*) FILTER (strftime(resolved_at, '%Y-%m') = '2020-03')
        - count(*) FILTER (strftime(resolved_at, '%Y-%m') = '2020-02') AS latest_change
FROM {{live_tickets}}
GROUP BY assignee_id
