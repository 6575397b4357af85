WITH tuples AS (
    SELECT DISTINCT g.country, p.poster_name, p.follower_count
    FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
)
SELECT country, quantile_disc(follower_count, 0.5) AS median_follower_count,
       COUNT(DISTINCT poster_name) AS posters
FROM tuples GROUP BY country
