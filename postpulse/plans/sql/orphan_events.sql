WITH posts AS (
    SELECT "index" AS ind, COUNT(*) AS post_rows FROM pin_posts GROUP BY "index"
), flagged AS (
    SELECT p.ind,
           EXISTS (SELECT 1 FROM geo_points g WHERE g.ind = p.ind) AS has_geo,
           EXISTS (SELECT 1 FROM user_records u WHERE u.ind = p.ind) AS has_user,
           p.post_rows
    FROM posts p
)
SELECT * FROM flagged WHERE NOT has_geo OR NOT has_user
