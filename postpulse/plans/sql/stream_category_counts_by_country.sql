-- source: stream
WITH pairs AS (
    SELECT g.country, p.category
    FROM clean_posts p JOIN clean_geo g
      ON p.ind = g.ind
     AND g.arrival BETWEEN p.arrival - INTERVAL 10 MINUTE AND p.arrival + INTERVAL 10 MINUTE
)
SELECT country, category, COUNT(*) AS pairs, COUNT(category) AS category_count
FROM pairs GROUP BY country, category
