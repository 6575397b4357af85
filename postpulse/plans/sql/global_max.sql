SELECT MAX(follower_count) AS max_follower_count FROM clean_posts
