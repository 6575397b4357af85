WITH messages AS (
    SELECT sequence_number, shard_id,
           approximate_arrival_timestamp AT TIME ZONE 'UTC' AS arrival,
           decode(data) AS payload
    FROM stream_messages
    WHERE partition_key = 'geo'
), objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj
    FROM messages
)
SELECT sequence_number, shard_id, arrival,
       CASE WHEN json_type(obj, '$.ind') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(obj, '$.ind') AS BIGINT) END AS ind,
       json_extract_string(obj, '$.timestamp') AS "timestamp",
       CASE WHEN json_type(obj, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(obj, '$.latitude') AS DOUBLE) END AS latitude,
       CASE WHEN json_type(obj, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(obj, '$.longitude') AS DOUBLE) END AS longitude,
       json_extract_string(obj, '$.country') AS country
FROM objects
