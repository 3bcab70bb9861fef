SELECT group_id, channel, count(*) AS resolved, count(*) FILTER (metric_set.replies < 1) AS unanswered,
    count(*) FILTER (
        metric_set.replies = 1 AND is_reopened IS NOT TRUE AND (metric_set.assignee_stations > 1) IS NOT TRUE
    ) AS first_contact,
    first_contact / resolved AS first_contact_rate
FROM {{live_tickets}}
WHERE is_resolved AND metric_set.replies IS NOT NULL
GROUP BY group_id, channel
