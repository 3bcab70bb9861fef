WITH tickets AS {{current_tickets}},
users AS {{current_users}},
texts (field, text) AS (
    SELECT 'subject', subject FROM tickets
    UNION ALL SELECT 'raw_subject', raw_subject FROM tickets
    UNION ALL SELECT 'tags', unnest(tags) FROM tickets
    UNION ALL SELECT 'via.source.from.subject', via.source."from".subject FROM tickets
    UNION ALL SELECT 'via.source.from.name', via.source."from".name FROM tickets
    UNION ALL SELECT 'name', name FROM users
    UNION ALL SELECT 'email', email FROM users
    UNION ALL SELECT 'phone', phone FROM users
    UNION ALL SELECT 'photo.content_url', photo.content_url FROM users
),
widths AS (
    SELECT field, if(field = 'phone', 50, 255) AS width
    FROM unnest(['subject', 'raw_subject', 'tags', 'via.source.from.subject', 'via.source.from.name',
                 'name', 'email', 'phone', 'photo.content_url']) AS listed (field)
)
SELECT field, width, count(text) AS value_count, count(*) FILTER (length(text) > width) AS cut_count,
    coalesce(sum(length(text) - width) FILTER (length(text) > width), 0)::BIGINT AS lost_characters,
    max(length(text))::INTEGER AS longest
FROM widths LEFT JOIN texts USING (field)
GROUP BY field, width
