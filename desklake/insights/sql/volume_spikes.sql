WITH tagged AS (SELECT tag, created_at::DATE AS report_date FROM {{tagged_tickets}} WHERE created_at IS NOT NULL),
days AS (
    SELECT *, (
        SELECT count(*) FROM tagged t
        WHERE t.tag = d.tag AND t.report_date BETWEEN d.report_date - 28 AND d.report_date - 1
    ) AS prior_tickets
    FROM (SELECT tag, report_date, count(*) AS tickets FROM tagged GROUP BY ALL) d
)
SELECT *, prior_tickets / 28 AS baseline FROM days WHERE tickets >= 3 AND tickets * 7 > prior_tickets
