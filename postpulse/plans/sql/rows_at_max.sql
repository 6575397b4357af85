SELECT * FROM clean_posts WHERE follower_count = (SELECT MAX(follower_count) FROM clean_posts)
