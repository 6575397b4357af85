WITH ranked AS (
    SELECT category, poster_name, follower_count, row_number() OVER (
        PARTITION BY category
        ORDER BY follower_count DESC NULLS LAST, poster_name ASC NULLS LAST) AS rn
    FROM clean_posts
), per_poster AS (
    SELECT category, poster_name, COUNT(*) AS posts FROM clean_posts GROUP BY 1, 2
)
SELECT r.category, r.poster_name, r.follower_count, c.posts
FROM ranked r JOIN per_poster c
  ON r.category IS NOT DISTINCT FROM c.category
 AND r.poster_name IS NOT DISTINCT FROM c.poster_name
WHERE r.rn = 1
