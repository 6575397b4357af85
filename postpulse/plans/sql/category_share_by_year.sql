SELECT CAST(year(g."timestamp") AS INTEGER) AS post_year, p.category, COUNT(*) AS posts,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY CAST(year(g."timestamp") AS INTEGER)) AS share
FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
WHERE g."timestamp" IS NOT NULL AND p.category IS NOT NULL
GROUP BY 1, 2
