SELECT stream_name, CAST(arrival AS DATE) AS arrival_date, COUNT(*) AS messages,
       CAST(SUM(payload_bytes) AS BIGINT) AS payload_bytes,
       MIN(arrival) AS first_arrival, MAX(arrival) AS last_arrival,
       COUNT(*) FILTER (regexp_matches(stream_name, '-(pin|geo|user)$')) AS replayed
FROM (
    SELECT DISTINCT stream_name, shard_id, sequence_number, octet_length(data) AS payload_bytes,
           approximate_arrival_timestamp AT TIME ZONE 'UTC' AS arrival
    FROM stream_messages
)
GROUP BY stream_name, CAST(arrival AS DATE)
