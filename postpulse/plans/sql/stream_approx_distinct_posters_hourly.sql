-- source: stream
SELECT date_trunc('hour', arrival) AS hour_start, COUNT(DISTINCT poster_name) AS posters
FROM clean_posts
GROUP BY 1
