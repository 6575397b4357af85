SELECT stream_name,
       date_trunc('hour', approximate_arrival_timestamp AT TIME ZONE 'UTC') AS hour_start,
       COUNT(*) AS messages, CAST(SUM(octet_length(data)) AS BIGINT) AS payload_bytes
FROM stream_messages
GROUP BY 1, 2
