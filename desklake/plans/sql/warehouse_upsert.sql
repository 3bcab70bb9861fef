SELECT id, updated_at, status[:50] AS status, via.channel[:50] AS channel, metric_set.replies AS replies,
    coalesce(len(tags), 0) AS tag_rows,
    coalesce(list_aggregate(list_sort([tag[:255] FOR tag IN tags]), 'string_agg', ','), '') AS tag_list,
    CASE WHEN fetched_at < '2020-01-01' THEN 0
         WHEN fetched_at < '2020-02-01' THEN 1
         WHEN fetched_at < '2020-03-01' THEN 2
         ELSE 3 END AS last_batch
FROM ticket_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, last_batch, seq) = 1
