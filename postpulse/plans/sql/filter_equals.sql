SELECT * FROM clean_posts WHERE is_image_or_video = 'video'
