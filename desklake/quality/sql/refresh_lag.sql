WITH versions AS {{ticket_versions}},
lags AS (
    SELECT fetched_at::DATE AS fetch_date, greatest(date_sub('minute', updated_at, fetched_at), 0) AS lag,
        EXISTS (FROM versions o WHERE o.id = v.id AND o.updated_at > v.updated_at AND o.seq < v.seq) AS overtaken
    FROM versions v
)
SELECT fetch_date, count(*) AS versions, count(*) FILTER (lag > 45) AS late,
    count(*) FILTER (overtaken) AS out_of_order,
    avg(lag) AS mean_lag, quantile_cont(lag, 0.9) AS p90_lag, max(lag) AS max_lag
FROM lags
GROUP BY fetch_date
