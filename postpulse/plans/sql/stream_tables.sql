-- Raw records decoded from stream_messages (DuckDB dialect): one row per
-- message of each entity's stream, with its sequence number and arrival
-- time. A payload that is not a JSON object gives NULL fields; a field of
-- the wrong JSON type (a quoted id, say) is NULL.
stream_objects AS (
    SELECT sequence_number, stream_name, shard_id,
           approximate_arrival_timestamp AT TIME ZONE 'UTC' AS arrival,
           CASE WHEN json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT'
                THEN decode(data) END AS obj
    FROM stream_messages
),
stream_pin AS (
    SELECT sequence_number, arrival,
        CASE WHEN json_type(obj, '$.index') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract(obj, '$.index') AS BIGINT) END AS "index",
        json_extract_string(obj, '$.unique_id') AS unique_id,
        json_extract_string(obj, '$.title') AS title,
        json_extract_string(obj, '$.description') AS description,
        json_extract_string(obj, '$.poster_name') AS poster_name,
        json_extract_string(obj, '$.follower_count') AS follower_count,
        json_extract_string(obj, '$.tag_list') AS tag_list,
        json_extract_string(obj, '$.is_image_or_video') AS is_image_or_video,
        json_extract_string(obj, '$.image_src') AS image_src,
        CASE WHEN json_type(obj, '$.downloaded') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(obj, '$.downloaded') AS INTEGER) END AS downloaded,
        json_extract_string(obj, '$.save_location') AS save_location,
        json_extract_string(obj, '$.category') AS category
    FROM stream_objects WHERE suffix(stream_name, '-pin')
),
stream_geo AS (
    SELECT sequence_number, arrival,
        CASE WHEN json_type(obj, '$.ind') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract(obj, '$.ind') AS BIGINT) END AS ind,
        json_extract_string(obj, '$.timestamp') AS "timestamp",
        CASE WHEN json_type(obj, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
             THEN CAST(json_extract(obj, '$.latitude') AS DOUBLE) END AS latitude,
        CASE WHEN json_type(obj, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
             THEN CAST(json_extract(obj, '$.longitude') AS DOUBLE) END AS longitude,
        json_extract_string(obj, '$.country') AS country
    FROM stream_objects WHERE suffix(stream_name, '-geo')
),
stream_user AS (
    SELECT sequence_number, arrival,
        CASE WHEN json_type(obj, '$.ind') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract(obj, '$.ind') AS BIGINT) END AS ind,
        json_extract_string(obj, '$.first_name') AS first_name,
        json_extract_string(obj, '$.last_name') AS last_name,
        json_extract_string(obj, '$.age') AS age,
        json_extract_string(obj, '$.date_joined') AS date_joined
    FROM stream_objects WHERE suffix(stream_name, '-user')
),
