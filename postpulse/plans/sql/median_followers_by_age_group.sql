WITH tuples AS (
    SELECT DISTINCT u.user_name, u.date_joined, u.age_group, p.follower_count
    FROM clean_posts p JOIN user_groups u ON p.ind = u.ind
)
SELECT age_group, quantile_disc(follower_count, 0.5) AS median_follower_count
FROM tuples GROUP BY age_group ORDER BY age_group ASC NULLS FIRST
