SELECT category, is_image_or_video, COUNT(title) AS titles FROM clean_posts GROUP BY 1, 2
