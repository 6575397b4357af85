SELECT g.country, CAST(year(g."timestamp") AS INTEGER) AS post_year, COUNT(*) AS posts
FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
GROUP BY 1, 2
