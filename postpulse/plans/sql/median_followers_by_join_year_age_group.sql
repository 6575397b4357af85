WITH tuples AS (
    SELECT DISTINCT u.user_name, u.age_group, u.date_joined, p.follower_count
    FROM clean_posts p JOIN user_groups u ON p.ind = u.ind
)
SELECT CAST(year(date_joined) AS INTEGER) AS post_year, age_group,
       quantile_disc(follower_count, 0.5) AS median_follower_count
FROM tuples GROUP BY 1, 2 ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST
