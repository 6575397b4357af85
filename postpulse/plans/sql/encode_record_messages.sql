SELECT 'pin' AS entity, "index" AS ind,
       CAST(json_object('records', [json_object('value', json_object(
           'index', "index", 'unique_id', unique_id, 'title', title, 'description', description,
           'poster_name', poster_name, 'follower_count', follower_count, 'tag_list', tag_list,
           'is_image_or_video', is_image_or_video, 'image_src', image_src,
           'downloaded', downloaded, 'save_location', save_location, 'category', category))])
       AS VARCHAR) AS message
FROM pin_posts
UNION ALL
SELECT 'geo', ind,
       CAST(json_object('records', [json_object('value', json_object(
           'ind', ind, 'timestamp', "timestamp", 'latitude', latitude, 'longitude', longitude,
           'country', country))]) AS VARCHAR)
FROM geo_points
UNION ALL
SELECT 'user', ind,
       CAST(json_object('records', [json_object('value', json_object(
           'ind', ind, 'first_name', first_name, 'last_name', last_name, 'age', age,
           'date_joined', date_joined))]) AS VARCHAR)
FROM user_records
