SELECT entity, COUNT(*) AS row_count
FROM (SELECT regexp_extract(stream_name, '-(pin|geo|user)$', 1) AS entity FROM stream_messages)
WHERE entity <> ''
GROUP BY entity
