WITH sends AS (
    SELECT DISTINCT ON (stream_name, shard_id, sequence_number)
           stream_name, data, approximate_arrival_timestamp AS t
    FROM stream_messages
), per_payload AS (
    SELECT stream_name, data, COUNT(*) AS n,
           epoch_us(MAX(t)) - epoch_us(MIN(t)) AS span
    FROM sends GROUP BY stream_name, data
)
SELECT stream_name, COUNT(*) AS payloads,
       COUNT(CASE WHEN n > 1 THEN 1 END) AS retried_payloads,
       CAST(SUM(n - 1) AS BIGINT) AS retries, MAX(n) AS max_sends,
       MAX(span) / 1000000.0 AS max_retry_seconds
FROM per_payload GROUP BY stream_name
