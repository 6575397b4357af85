WITH messages AS (
    SELECT sequence_number, stream_name, shard_id, decode(data) AS payload,
           CASE WHEN json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT'
                THEN decode(data) END AS obj,
           CASE WHEN suffix(stream_name, '-pin') THEN '$.index' ELSE '$.ind' END AS id_path
    FROM stream_messages
), classified AS (
    SELECT *,
        CASE
            WHEN obj IS NULL THEN 'not_json'
            WHEN coalesce(json_type(obj, id_path), 'NULL') NOT IN ('UBIGINT', 'BIGINT')
                THEN 'bad_id'
        END AS reason
    FROM messages
)
SELECT sequence_number, stream_name, shard_id, payload, reason
FROM classified WHERE reason IS NOT NULL
