SELECT p.*, g.country, g.coordinates, g."timestamp"
FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
