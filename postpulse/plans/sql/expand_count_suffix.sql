WITH parts AS (
    SELECT "index", follower_count,
           regexp_matches(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$') AS ok,
           regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 1) AS whole,
           regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 3) AS frac,
           regexp_extract(follower_count, '^([0-9]+)(\.([0-9]+))?([kM]?)$', 4) AS suffix
    FROM pin_posts
), valued AS (
    SELECT *,
           TRY_CAST(whole AS HUGEINT) * (CASE suffix WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END)
           + (CASE suffix
                  WHEN 'k' THEN CAST(substr(rpad(frac, 6, '0'), 1, 3) AS HUGEINT)
                  WHEN 'M' THEN CAST(substr(rpad(frac, 6, '0'), 1, 6) AS HUGEINT)
                  ELSE 0 END) AS v
    FROM parts
)
SELECT "index", follower_count,
       CASE WHEN ok AND v <= 2147483647 THEN CAST(v AS INTEGER) END AS parsed
FROM valued
