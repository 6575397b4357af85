SELECT sequence_number, stream_name, shard_id, decode(data) AS payload FROM stream_messages
