-- Each live ticket once per distinct non-null tag.
SELECT *, unnest(list_distinct(tags)) AS tag FROM {{live_tickets}}
