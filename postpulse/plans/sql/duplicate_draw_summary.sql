WITH pin_rows AS (
    SELECT "index" AS id, COUNT(*) AS copies
    FROM pin_posts
    GROUP BY "index", unique_id, title, description, poster_name, follower_count, tag_list,
             is_image_or_video, image_src, downloaded, save_location, category
), geo_rows AS (
    SELECT ind AS id, COUNT(*) AS copies
    FROM geo_points GROUP BY ind, "timestamp", latitude, longitude, country
), user_rows AS (
    SELECT ind AS id, COUNT(*) AS copies
    FROM user_records GROUP BY ind, first_name, last_name, age, date_joined
), variants AS (
    SELECT 'pin' AS entity, * FROM pin_rows
    UNION ALL SELECT 'geo', * FROM geo_rows
    UNION ALL SELECT 'user', * FROM user_rows
), per_id AS (
    SELECT entity, id, SUM(copies) AS n, COUNT(*) AS v FROM variants GROUP BY entity, id
)
SELECT entity,
       CAST(SUM(n) AS BIGINT) AS row_count,
       CAST(SUM(v) AS BIGINT) AS distinct_rows,
       COUNT(id) AS distinct_ind,
       CAST(MAX(CASE WHEN id IS NOT NULL THEN n END) AS BIGINT) AS max_copies,
       COUNT(CASE WHEN id IS NOT NULL AND v > 1 THEN 1 END) AS conflicting_ind
FROM per_id GROUP BY entity
