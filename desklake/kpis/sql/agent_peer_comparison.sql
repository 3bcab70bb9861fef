WITH resolved AS (
    SELECT group_id, assignee_id, metric_set.full_resolution_time_in_minutes.business AS taken,
        median(taken) OVER (PARTITION BY group_id) AS group_median
    FROM {{live_tickets}}
    WHERE is_resolved AND group_id IS NOT NULL AND assignee_id IS NOT NULL AND taken IS NOT NULL
)
SELECT group_id, assignee_id, count(*) AS measured, median(taken) AS agent_median, group_median,
    median(taken) / nullif(group_median, 0) AS ratio,
    (rank() OVER (PARTITION BY group_id ORDER BY median(taken)))::INTEGER AS rank_no
FROM resolved
GROUP BY group_id, assignee_id, group_median
