WITH parts AS (
    SELECT "index" AS ind, unique_id, follower_count,
           regexp_matches(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$') AS ok,
           TRY_CAST(regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 1) AS HUGEINT)
             * (CASE regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 4)
                    WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END)
           + (CASE regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 4)
                  WHEN 'k' THEN CAST(substr(rpad(regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 3), 6, '0'), 1, 3) AS HUGEINT)
                  WHEN 'M' THEN CAST(substr(rpad(regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 3), 6, '0'), 1, 6) AS HUGEINT)
                  ELSE 0 END) AS v
    FROM pin_posts
), flagged AS (
    SELECT ind, unique_id, follower_count,
           CASE
               WHEN unique_id IS NULL THEN 'unique_id'
               WHEN follower_count IS NOT NULL AND follower_count <> 'User Info Error'
                    AND NOT (ok AND v IS NOT NULL AND v <= 2147483647) THEN 'follower_count'
           END AS reason
    FROM parts
)
SELECT * FROM flagged WHERE reason IS NOT NULL
