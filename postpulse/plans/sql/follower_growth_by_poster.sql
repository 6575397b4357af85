WITH obs AS (
    SELECT DISTINCT p.poster_name, g."timestamp" AS ts, p.follower_count
    FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
    WHERE p.poster_name IS NOT NULL AND p.follower_count IS NOT NULL
      AND g."timestamp" IS NOT NULL
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY poster_name ORDER BY ts ASC, follower_count DESC) AS rf,
        row_number() OVER (PARTITION BY poster_name ORDER BY ts DESC, follower_count DESC) AS rl,
        COUNT(*) OVER (PARTITION BY poster_name) AS n
    FROM obs
)
SELECT poster_name,
       MAX(CASE WHEN rf = 1 THEN follower_count END) AS first_count,
       MAX(CASE WHEN rl = 1 THEN follower_count END) AS last_count,
       CAST(MAX(CASE WHEN rl = 1 THEN follower_count END) AS BIGINT)
         - CAST(MAX(CASE WHEN rf = 1 THEN follower_count END) AS BIGINT) AS change,
       n AS observations
FROM ranked WHERE n >= 2
GROUP BY poster_name, n
