WITH tuples AS (
    SELECT DISTINCT u.user_name, u.date_joined, p.follower_count
    FROM clean_posts p JOIN clean_users u ON p.ind = u.ind
)
SELECT CAST(year(date_joined) AS INTEGER) AS post_year,
       quantile_disc(follower_count, 0.5) AS median_follower_count
FROM tuples GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
