WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY stream_name, shard_id, sequence_number ORDER BY sequence_number) AS rn
    FROM stream_messages
)
SELECT sequence_number, stream_name, partition_key, shard_id,
       approximate_arrival_timestamp AT TIME ZONE 'UTC' AS approximate_arrival_timestamp, data
FROM numbered WHERE rn = 1
