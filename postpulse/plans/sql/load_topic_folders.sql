SELECT 'pin' AS entity, COUNT(*) AS records, COUNT(DISTINCT "index") AS distinct_ind,
       COUNT(*) - COUNT("index") AS null_ind
FROM pin_posts
UNION ALL
SELECT 'geo', COUNT(*), COUNT(DISTINCT ind), COUNT(*) - COUNT(ind) FROM geo_points
UNION ALL
SELECT 'user', COUNT(*), COUNT(DISTINCT ind), COUNT(*) - COUNT(ind) FROM user_records
