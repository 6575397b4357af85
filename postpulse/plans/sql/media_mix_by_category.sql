SELECT category, is_image_or_video, COUNT(*) AS posts,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY category) AS share
FROM clean_posts
GROUP BY category, is_image_or_video
