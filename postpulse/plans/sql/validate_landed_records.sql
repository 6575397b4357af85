WITH pin AS (
    SELECT
        COUNT(*) AS total_rows,
        COUNT(CASE WHEN title LIKE 'No Title Data Available' THEN 1 END) AS title_sentinel,
        COUNT(CASE WHEN description LIKE 'No description available%' THEN 1 END) AS description_sentinel,
        COUNT(CASE WHEN poster_name LIKE 'User Info Error' THEN 1 END) AS poster_sentinel,
        COUNT(CASE WHEN tag_list LIKE 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e' THEN 1 END) AS tag_sentinel,
        COUNT(CASE WHEN image_src LIKE 'Image src error.' THEN 1 END) AS image_sentinel
    FROM pin_posts
), fc AS (
    SELECT COUNT(*) AS follower_unparsed FROM (
        SELECT follower_count,
               regexp_matches(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$') AS ok,
               TRY_CAST(regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 1) AS HUGEINT)
                 * (CASE regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 4)
                        WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END)
               + (CASE regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 4)
                        WHEN 'k' THEN CAST(substr(rpad(regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 3), 6, '0'), 1, 3) AS HUGEINT)
                        WHEN 'M' THEN CAST(substr(rpad(regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 3), 6, '0'), 1, 6) AS HUGEINT)
                        ELSE 0 END) AS v
        FROM pin_posts WHERE follower_count IS NOT NULL
    ) WHERE NOT ok OR v IS NULL OR v > 2147483647
), geo AS (
    SELECT
        COUNT(*) AS total_rows,
        COUNT(CASE WHEN "timestamp" IS NOT NULL
                    AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NULL THEN 1 END) AS timestamp_unparsed,
        COUNT(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 END) AS coordinates_missing,
        COUNT(CASE WHEN latitude NOT BETWEEN -90 AND 90 THEN 1 END) AS latitude_out_of_range,
        COUNT(CASE WHEN longitude NOT BETWEEN -180 AND 180 THEN 1 END) AS longitude_out_of_range,
        COUNT(CASE WHEN country IS NULL THEN 1 END) AS country_missing
    FROM geo_points
), usr AS (
    SELECT
        COUNT(*) AS total_rows,
        COUNT(CASE WHEN age IS NOT NULL AND parsed_age IS NULL THEN 1 END) AS age_unparsed,
        COUNT(CASE WHEN parsed_age < 18 THEN 1 END) AS age_under_18,
        COUNT(CASE WHEN date_joined IS NOT NULL
                    AND try_strptime(date_joined, '%Y-%m-%d %H:%M:%S') IS NULL THEN 1 END) AS date_unparsed,
        COUNT(CASE WHEN first_name IS NULL AND last_name IS NULL THEN 1 END) AS name_missing
    FROM (
        SELECT *, TRY_CAST(NULLIF(regexp_extract(age, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS parsed_age
        FROM user_records
    )
)
SELECT 'pin' AS entity, rule, bad_rows, total_rows FROM (
    SELECT total_rows, title_sentinel, description_sentinel, poster_sentinel, tag_sentinel,
           image_sentinel, (SELECT follower_unparsed FROM fc) AS follower_unparsed FROM pin
) UNPIVOT (bad_rows FOR rule IN (title_sentinel, description_sentinel, poster_sentinel,
                                 tag_sentinel, image_sentinel, follower_unparsed))
UNION ALL
SELECT 'geo', rule, bad_rows, total_rows FROM geo
UNPIVOT (bad_rows FOR rule IN (timestamp_unparsed, coordinates_missing, latitude_out_of_range,
                               longitude_out_of_range, country_missing))
UNION ALL
SELECT 'user', rule, bad_rows, total_rows FROM usr
UNPIVOT (bad_rows FOR rule IN (age_unparsed, age_under_18, date_unparsed, name_missing))
