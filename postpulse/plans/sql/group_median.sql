SELECT category, quantile_disc(follower_count, 0.5) AS median_follower_count
FROM clean_posts GROUP BY category
