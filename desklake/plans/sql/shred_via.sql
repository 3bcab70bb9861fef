WITH records AS {{snapshot_records}},
fields AS (SELECT * FROM {{loaded_fields}} WHERE part = 'via' OR (part = 'tickets' AND path = 'id'))
SELECT pair_id, pos,
    v['id']::BIGINT AS ticket_id,
    v['via.channel'][:50] AS channel,
    v['via.source.from.channel'][:50] AS source_channel,
    v['via.source.from.subject'][:255] AS source_subject,
    v['via.source.from.ticket_id']::BIGINT AS source_ticket_id,
    v['via.source.rel'][:50] AS rel,
    v['via.source.from.name'][:255] AS source_from_name,
    v['via.source.from.address'][:255] AS source_from_address,
    v['via.source.to.name'][:255] AS source_to_name,
    v['via.source.to.address'][:255] AS source_to_address
FROM {{typed_records}}
WHERE NOT malformed
