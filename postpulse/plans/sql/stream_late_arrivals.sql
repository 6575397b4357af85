SELECT stream_name, COUNT(*) AS messages, COUNT(delay) AS late_messages,
       quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.95) AS p95_delay,
       quantile_disc(delay, 0.99) AS p99_delay, MAX(delay) AS max_delay
FROM (
    SELECT stream_name, CASE WHEN latest > arrival THEN (latest - arrival) / 1000000.0::DOUBLE END AS delay
    FROM (
        SELECT stream_name, arrival, MAX(arrival) OVER (
            PARTITION BY stream_name ORDER BY position
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
        FROM (
            SELECT stream_name, MIN(delivery_position) AS position,
                   arg_min(epoch_us(approximate_arrival_timestamp), delivery_position) AS arrival
            FROM stream_deliveries GROUP BY stream_name, shard_id, sequence_number
        )
    )
)
GROUP BY stream_name
