WITH pairs AS (
    SELECT DISTINCT category, poster_name, follower_count FROM clean_posts
)
SELECT category, COUNT(follower_count) AS n,
       quantile_disc(follower_count, 0.25) AS q1,
       quantile_disc(follower_count, 0.5) AS q2,
       quantile_disc(follower_count, 0.75) AS q3
FROM pairs GROUP BY category
