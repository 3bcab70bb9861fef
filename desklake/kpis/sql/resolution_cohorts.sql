SELECT month_start, horizon_days, count(*) FILTER (deadline <= '2020-04-01') AS observed,
    count(*) FILTER (deadline <= '2020-04-01' AND resolved_at <= deadline) AS resolved,
    resolved / nullif(observed, 0) AS share
FROM (
    SELECT *, created_at + to_days(horizon_days) AS deadline
    FROM (SELECT *, unnest([1, 3, 7, 30]) AS horizon_days FROM {{live_tickets}} WHERE created_at IS NOT NULL)
)
GROUP BY month_start, horizon_days
