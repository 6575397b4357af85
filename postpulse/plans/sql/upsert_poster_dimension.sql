WITH obs AS (
    SELECT DISTINCT p.poster_name, p.ind, p.follower_count, g."timestamp" AS ts
    FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
    WHERE p.poster_name IS NOT NULL AND p.follower_count IS NOT NULL
      AND g."timestamp" IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY poster_name ORDER BY ts DESC, follower_count DESC) AS rn,
        COUNT(DISTINCT ind) OVER (PARTITION BY poster_name) AS posts
    FROM obs
)
SELECT poster_name, follower_count, ts AS last_seen, posts FROM ranked WHERE rn = 1
