SELECT sequence_number, stream_name, partition_key, shard_id,
       approximate_arrival_timestamp AT TIME ZONE 'UTC' AS approximate_arrival_timestamp, data
FROM stream_messages
