WITH ranked AS (
    SELECT category, poster_name, follower_count, row_number() OVER (
        PARTITION BY category
        ORDER BY follower_count DESC NULLS LAST, poster_name ASC NULLS LAST) AS rn
    FROM clean_posts
)
SELECT category, poster_name, follower_count FROM ranked WHERE rn = 1
