SELECT g.country, COUNT(DISTINCT p.poster_name) AS posters
FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
GROUP BY g.country
