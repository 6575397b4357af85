-- source: stream
SELECT stream_name, field, json_type, COUNT(*) AS messages,
       CASE WHEN kind IS NULL THEN 'unknown' WHEN json_type = 'absent' THEN 'missing'
            WHEN json_type = 'null' OR (kind = 'text' AND json_type = 'string')
                OR (kind <> 'text' AND json_type = 'integer')
                OR (kind = 'double' AND json_type = 'decimal') THEN 'ok'
            ELSE 'mismatch' END AS status
FROM (
    WITH declared AS (
        SELECT unnest(['pin', 'pin', 'geo', 'geo', 'geo', 'user', 'user']) AS entity,
               unnest(['whole', 'text', 'whole', 'text', 'double', 'whole', 'text']) AS kind,
               unnest([['index', 'downloaded'],
                       ['unique_id', 'title', 'description', 'poster_name', 'follower_count', 'tag_list',
                        'is_image_or_video', 'image_src', 'save_location', 'category'],
                       ['ind'], ['timestamp', 'country'], ['latitude', 'longitude'],
                       ['ind'], ['first_name', 'last_name', 'age', 'date_joined']]) AS fields
    ),
    columns AS (SELECT entity, kind, unnest(fields) AS field FROM declared),
    objects AS (
        SELECT stream_name, regexp_extract(stream_name, '-(pin|geo|user)$', 1) AS entity, obj
        FROM stream_objects WHERE obj IS NOT NULL
    ),
    found AS (
        SELECT stream_name, entity, field,
               CASE json_type(obj, '$."' || field || '"')
                   WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
                   WHEN 'DOUBLE' THEN 'decimal' ELSE lower(json_type(obj, '$."' || field || '"')) END
                   AS json_type
        FROM (SELECT *, unnest(json_keys(obj)) AS field FROM objects WHERE entity <> '')
        UNION ALL
        SELECT stream_name, entity, field, 'absent'
        FROM objects JOIN columns USING (entity) WHERE NOT list_contains(json_keys(obj), field)
    )
    SELECT * FROM found LEFT JOIN columns USING (entity, field)
)
GROUP BY ALL
