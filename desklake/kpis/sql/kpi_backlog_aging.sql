SELECT priority,
    CASE WHEN waited IS NULL THEN 'unknown'
         WHEN waited < 1440 THEN '0-1'
         WHEN waited < 3 * 1440 THEN '1-3'
         WHEN waited < 7 * 1440 THEN '3-7'
         WHEN waited < 30 * 1440 THEN '7-30'
         ELSE '30+' END AS bucket,
    count(*) AS open_tickets, max(waited) AS oldest_minutes
FROM (SELECT *, CASE WHEN created_at <= '2020-04-01' THEN age_minutes END AS waited FROM {{live_tickets}})
WHERE NOT is_resolved
GROUP BY ALL
