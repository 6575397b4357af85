-- source: stream
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ind ORDER BY arrival DESC, sequence_number DESC) AS rn
    FROM clean_posts WHERE ind IS NOT NULL
)
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list,
       is_image_or_video, image_src, save_location, category, sequence_number, arrival
FROM ranked WHERE rn = 1
