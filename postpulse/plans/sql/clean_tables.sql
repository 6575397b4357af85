-- Cleaned posts, locations and users over the raw tables pin_posts,
-- geo_points and user_records (DuckDB dialect). Used as common table
-- expressions in front of every reference query in this folder. Over
-- decoded stream messages, /*meta*/ passes the message metadata through.
clean_posts AS (
    SELECT /*meta*/
        CAST("index" AS BIGINT) AS ind,
        unique_id,
        CASE WHEN title LIKE 'No Title Data Available' THEN NULL ELSE title END AS title,
        CASE WHEN description LIKE 'No description available%' THEN NULL ELSE description END AS description,
        CASE
            WHEN regexp_matches(fc, '^([0-9]+)(\.([0-9]+))?([kM]?)$') THEN (
                CASE WHEN fc_value <= 2147483647 THEN CAST(fc_value AS INTEGER) END)
        END AS follower_count,
        CASE WHEN poster_name LIKE 'User Info Error' THEN NULL ELSE poster_name END AS poster_name,
        CASE WHEN tag_list LIKE 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN NULL ELSE tag_list END AS tag_list,
        is_image_or_video,
        CASE WHEN image_src LIKE 'Image src error.' THEN NULL ELSE image_src END AS image_src,
        replace(save_location, 'Local save in ', '') AS save_location,
        category
    FROM (
        SELECT *,
            TRY_CAST(fc_whole AS HUGEINT)
                * (CASE fc_suffix WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END)
            + (CASE fc_suffix
                   WHEN 'k' THEN CAST(substr(rpad(fc_frac, 6, '0'), 1, 3) AS HUGEINT)
                   WHEN 'M' THEN CAST(substr(rpad(fc_frac, 6, '0'), 1, 6) AS HUGEINT)
                   ELSE 0 END) AS fc_value
        FROM (
            SELECT *,
                regexp_extract(fc, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 1) AS fc_whole,
                regexp_extract(fc, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 3) AS fc_frac,
                regexp_extract(fc, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 4) AS fc_suffix
            FROM (
                SELECT *,
                    CASE WHEN follower_count LIKE 'User Info Error' THEN NULL ELSE follower_count END AS fc
                FROM pin_posts
            )
        )
    )
),
clean_geo AS (
    SELECT /*meta*/
        CAST(ind AS BIGINT) AS ind,
        country,
        [CAST(latitude AS DOUBLE), CAST(longitude AS DOUBLE)] AS coordinates,
        try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS "timestamp"
    FROM geo_points
),
clean_users AS (
    SELECT /*meta*/
        CAST(ind AS BIGINT) AS ind,
        concat_ws(' ', first_name, last_name) AS user_name,
        TRY_CAST(NULLIF(regexp_extract(age, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS age,
        try_strptime(date_joined, '%Y-%m-%d %H:%M:%S') AS date_joined
    FROM user_records
),
user_groups AS (
    SELECT *,
        CASE
            WHEN age BETWEEN 18 AND 24 THEN '18-24'
            WHEN age BETWEEN 25 AND 35 THEN '25-35'
            WHEN age BETWEEN 36 AND 50 THEN '36-50'
            WHEN age > 50 THEN '50+'
        END AS age_group
    FROM clean_users
)
