SELECT g.country, u.age_group, COUNT(*) AS posts,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY g.country) AS share
FROM clean_posts p
JOIN clean_geo g ON p.ind = g.ind
JOIN user_groups u ON p.ind = u.ind
GROUP BY g.country, u.age_group
