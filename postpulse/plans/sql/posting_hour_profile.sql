SELECT g.country, CAST(isodow(g."timestamp") AS INTEGER) AS weekday,
       CAST(hour(g."timestamp") AS INTEGER) AS hour, COUNT(*) AS posts
FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
WHERE g."timestamp" IS NOT NULL
GROUP BY 1, 2, 3
