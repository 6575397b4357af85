WITH ranked AS (
    SELECT g.country, p.poster_name, p.follower_count, row_number() OVER (
        PARTITION BY g.country
        ORDER BY p.follower_count DESC NULLS LAST, p.poster_name ASC NULLS LAST) AS rn
    FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
), top AS (
    SELECT country, poster_name, follower_count FROM ranked WHERE rn = 1
)
SELECT * FROM top WHERE follower_count = (SELECT max(follower_count) FROM top)
