-- source: stream
SELECT poster_name, MIN(arrival) AS session_start, MAX(arrival) AS session_end,
       COUNT(*) AS messages, COUNT(DISTINCT ind) AS events
FROM (
    SELECT *, SUM(begins) OVER (PARTITION BY poster_name ORDER BY arrival, sequence_number) AS number
    FROM (
        SELECT *, CASE WHEN arrival <= lag(arrival) OVER (
            PARTITION BY poster_name ORDER BY arrival, sequence_number) + INTERVAL 30 MINUTE
            THEN 0 ELSE 1 END AS begins
        FROM (SELECT DISTINCT sequence_number, arrival, ind, poster_name FROM clean_posts
              WHERE poster_name IS NOT NULL)
    )
)
GROUP BY poster_name, number
