-- source: both
SELECT ind, unique_id, title, description, follower_count, poster_name, tag_list,
       is_image_or_video, image_src, save_location, category, country, coordinates, post_time,
       user_name, age, date_joined, post_source
FROM (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ind ORDER BY post_source DESC, arrival DESC,
            sequence_number DESC, unique_id, title, description, follower_count, poster_name,
            tag_list, is_image_or_video, image_src, save_location, category) AS place
        FROM (
            SELECT *, 'landed' AS post_source FROM clean_posts
            UNION ALL BY NAME SELECT *, 'stream' AS post_source FROM streamed_posts
        )
    ) WHERE place = 1 AND ind IS NOT NULL
) AS posts
LEFT JOIN (
    SELECT ind, country, coordinates, "timestamp" AS post_time FROM (
        SELECT *, row_number() OVER (PARTITION BY ind ORDER BY source DESC, arrival DESC,
            sequence_number DESC, country, coordinates[1], coordinates[2], "timestamp") AS place
        FROM (
            SELECT *, 'landed' AS source FROM clean_geo
            UNION ALL BY NAME SELECT *, 'stream' AS source FROM streamed_geo
        )
    ) WHERE place = 1
) AS locations USING (ind)
LEFT JOIN (
    SELECT ind, user_name, age, date_joined FROM (
        SELECT *, row_number() OVER (PARTITION BY ind ORDER BY source DESC, arrival DESC,
            sequence_number DESC, user_name, age, date_joined) AS place
        FROM (
            SELECT *, 'landed' AS source FROM clean_users
            UNION ALL BY NAME SELECT *, 'stream' AS source FROM streamed_users
        )
    ) WHERE place = 1
) AS users USING (ind)
