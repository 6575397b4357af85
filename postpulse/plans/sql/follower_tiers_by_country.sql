WITH best AS (
    SELECT g.country, p.poster_name, MAX(p.follower_count) AS follower_count
    FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
    WHERE p.poster_name IS NOT NULL AND p.follower_count IS NOT NULL
    GROUP BY g.country, p.poster_name
)
SELECT country,
       CASE
           WHEN follower_count < 1000 THEN 'under_1k'
           WHEN follower_count < 100000 THEN '1k_100k'
           WHEN follower_count < 1000000 THEN '100k_1m'
           ELSE '1m_plus'
       END AS tier,
       COUNT(*) AS posters
FROM best GROUP BY 1, 2
