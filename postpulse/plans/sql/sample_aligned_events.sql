WITH ids AS (
    SELECT "index" AS ind FROM pin_posts
    UNION ALL SELECT ind FROM geo_points
    UNION ALL SELECT ind FROM user_records
), bounds AS (
    SELECT MIN(ind) AS lo, MAX(ind) - MIN(ind) + 1 AS span FROM ids
), draws AS (
    SELECT row_number() OVER () - 1 AS draw FROM pin_posts
), keyed AS (
    SELECT d.draw,
           b.lo + CAST('0x' || substr(md5('42:' || CAST(d.draw AS VARCHAR)), 1, 15) AS BIGINT)
                  % b.span AS ind
    FROM draws d, bounds b
)
SELECT k.draw, 'pin' AS entity, k.ind FROM keyed k JOIN pin_posts p ON p."index" = k.ind
UNION ALL
SELECT k.draw, 'geo', k.ind FROM keyed k JOIN geo_points g ON g.ind = k.ind
UNION ALL
SELECT k.draw, 'user', k.ind FROM keyed k JOIN user_records u ON u.ind = k.ind
