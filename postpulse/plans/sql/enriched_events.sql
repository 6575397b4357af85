SELECT p.ind, p.unique_id, p.title, p.description, p.follower_count, p.poster_name,
       p.tag_list, p.is_image_or_video, p.image_src, p.save_location, p.category,
       g.country, g.coordinates, g."timestamp" AS post_time,
       u.user_name, u.age, u.date_joined,
       CAST(year(g."timestamp") AS INTEGER) AS post_year
FROM clean_posts p
JOIN clean_geo g ON p.ind = g.ind
JOIN clean_users u ON p.ind = u.ind
