WITH seen AS (
    SELECT DISTINCT poster_name, "timestamp" AS post_time, ind, follower_count
    FROM clean_posts JOIN clean_geo USING (ind)
    WHERE poster_name IS NOT NULL AND follower_count IS NOT NULL AND "timestamp" IS NOT NULL
),
counts AS (
    SELECT poster_name, post_time, MAX(follower_count) AS follower_count FROM seen GROUP BY poster_name, post_time
),
changes AS (
    SELECT * FROM counts
    QUALIFY follower_count IS DISTINCT FROM
        lag(follower_count) OVER (PARTITION BY poster_name ORDER BY post_time)
),
periods AS (
    SELECT poster_name, post_time AS valid_from,
           lead(post_time) OVER (PARTITION BY poster_name ORDER BY post_time) AS valid_to, follower_count
    FROM changes
)
SELECT p.poster_name, valid_from, valid_to, p.follower_count, COUNT(DISTINCT ind) AS events
FROM periods p JOIN seen s ON s.poster_name = p.poster_name AND s.post_time >= valid_from
    AND (valid_to IS NULL OR s.post_time < valid_to)
GROUP BY ALL
