WITH joined AS (
    SELECT CAST(year(u.date_joined) AS INTEGER) AS join_year,
           CAST(year(g."timestamp") AS INTEGER) AS post_year, u.user_name, u.date_joined
    FROM clean_posts p
    JOIN clean_geo g ON p.ind = g.ind
    JOIN clean_users u ON p.ind = u.ind
    WHERE u.date_joined IS NOT NULL AND g."timestamp" IS NOT NULL
)
SELECT join_year, post_year, COUNT(*) AS posts,
       COUNT(DISTINCT (user_name, date_joined)) AS users
FROM joined GROUP BY 1, 2
