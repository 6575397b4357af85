WITH objects AS (
    SELECT sequence_number, shard_id,
           CASE WHEN json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT'
                THEN decode(data) END AS obj
    FROM stream_messages WHERE suffix(stream_name, '-geo')
)
SELECT sequence_number, shard_id,
       CASE WHEN json_type(obj, '$.ind') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(obj, '$.ind') AS BIGINT) END AS ind,
       json_extract_string(obj, '$.timestamp') AS "timestamp",
       CASE WHEN json_type(obj, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(obj, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(obj, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(obj, '$.longitude') AS DOUBLE) END AS longitude,
       json_extract_string(obj, '$.country') AS country
FROM objects
