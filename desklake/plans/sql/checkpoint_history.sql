WITH cursors AS (
    SELECT run_id,
        greatest(1546300800, max(max(generated_timestamp)) OVER (
            ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS start_cursor,
        max(generated_timestamp) AS newest
    FROM ticket_feed
    GROUP BY run_id
)
SELECT run_id, start_cursor, greatest(start_cursor, newest) AS end_cursor, count(DISTINCT seq) AS delivered,
    count(DISTINCT seq) FILTER (generated_timestamp < start_cursor) AS behind_cursor,
    count(DISTINCT seq) FILTER (generated_timestamp IS NULL) AS unstamped
FROM ticket_feed JOIN cursors USING (run_id)
GROUP BY ALL
