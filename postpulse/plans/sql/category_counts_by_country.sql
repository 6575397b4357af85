SELECT g.country, p.category, COUNT(*) AS post_rows, COUNT(p.category) AS category_count
FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
GROUP BY g.country, p.category
