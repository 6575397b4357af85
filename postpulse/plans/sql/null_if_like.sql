SELECT "index", unique_id, title,
       CASE WHEN description LIKE 'No description available%' THEN NULL ELSE description END AS description,
       poster_name, follower_count, tag_list, is_image_or_video, image_src, downloaded,
       save_location, category
FROM pin_posts
