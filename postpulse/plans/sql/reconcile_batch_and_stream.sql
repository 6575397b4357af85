-- source: both
SELECT entity, field,
       COUNT(*) FILTER (streamed_values IS NULL) AS landed_only,
       COUNT(*) FILTER (landed_values IS NULL) AS stream_only,
       COUNT(*) FILTER (landed_values IS NOT NULL AND streamed_values IS NOT NULL) AS compared,
       COUNT(*) FILTER (landed_values <> streamed_values) AS differing
FROM (
    SELECT entity, ind, item.field AS field,
           list_sort(list(DISTINCT coalesce('=' || item.value, 'NULL')) FILTER (landed)) AS landed_values,
           list_sort(list(DISTINCT coalesce('=' || item.value, 'NULL')) FILTER (NOT landed)) AS streamed_values
    FROM (
    SELECT 'pin' AS entity, ind, TRUE AS landed, unnest([
        {field: 'unique_id', value: CAST("unique_id" AS VARCHAR)},
        {field: 'title', value: CAST("title" AS VARCHAR)},
        {field: 'description', value: CAST("description" AS VARCHAR)},
        {field: 'follower_count', value: CAST("follower_count" AS VARCHAR)},
        {field: 'poster_name', value: CAST("poster_name" AS VARCHAR)},
        {field: 'tag_list', value: CAST("tag_list" AS VARCHAR)},
        {field: 'is_image_or_video', value: CAST("is_image_or_video" AS VARCHAR)},
        {field: 'image_src', value: CAST("image_src" AS VARCHAR)},
        {field: 'save_location', value: CAST("save_location" AS VARCHAR)},
        {field: 'category', value: CAST("category" AS VARCHAR)}]) AS item
    FROM clean_posts WHERE ind IS NOT NULL
    UNION ALL
    SELECT 'pin' AS entity, ind, FALSE AS landed, unnest([
        {field: 'unique_id', value: CAST("unique_id" AS VARCHAR)},
        {field: 'title', value: CAST("title" AS VARCHAR)},
        {field: 'description', value: CAST("description" AS VARCHAR)},
        {field: 'follower_count', value: CAST("follower_count" AS VARCHAR)},
        {field: 'poster_name', value: CAST("poster_name" AS VARCHAR)},
        {field: 'tag_list', value: CAST("tag_list" AS VARCHAR)},
        {field: 'is_image_or_video', value: CAST("is_image_or_video" AS VARCHAR)},
        {field: 'image_src', value: CAST("image_src" AS VARCHAR)},
        {field: 'save_location', value: CAST("save_location" AS VARCHAR)},
        {field: 'category', value: CAST("category" AS VARCHAR)}]) AS item
    FROM streamed_posts WHERE ind IS NOT NULL
    UNION ALL
    SELECT 'geo' AS entity, ind, TRUE AS landed, unnest([
        {field: 'country', value: CAST("country" AS VARCHAR)},
        {field: 'coordinates', value: CAST("coordinates" AS VARCHAR)},
        {field: 'timestamp', value: CAST("timestamp" AS VARCHAR)}]) AS item
    FROM clean_geo WHERE ind IS NOT NULL
    UNION ALL
    SELECT 'geo' AS entity, ind, FALSE AS landed, unnest([
        {field: 'country', value: CAST("country" AS VARCHAR)},
        {field: 'coordinates', value: CAST("coordinates" AS VARCHAR)},
        {field: 'timestamp', value: CAST("timestamp" AS VARCHAR)}]) AS item
    FROM streamed_geo WHERE ind IS NOT NULL
    UNION ALL
    SELECT 'user' AS entity, ind, TRUE AS landed, unnest([
        {field: 'user_name', value: CAST("user_name" AS VARCHAR)},
        {field: 'age', value: CAST("age" AS VARCHAR)},
        {field: 'date_joined', value: CAST("date_joined" AS VARCHAR)}]) AS item
    FROM clean_users WHERE ind IS NOT NULL
    UNION ALL
    SELECT 'user' AS entity, ind, FALSE AS landed, unnest([
        {field: 'user_name', value: CAST("user_name" AS VARCHAR)},
        {field: 'age', value: CAST("age" AS VARCHAR)},
        {field: 'date_joined', value: CAST("date_joined" AS VARCHAR)}]) AS item
    FROM streamed_users WHERE ind IS NOT NULL
    )
    GROUP BY entity, ind, item.field
)
GROUP BY entity, field
