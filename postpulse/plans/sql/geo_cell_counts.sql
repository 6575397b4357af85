SELECT CAST(floor(coordinates[1]) AS INTEGER) AS cell_lat,
       CAST(floor(coordinates[2]) AS INTEGER) AS cell_lon,
       COUNT(*) AS posts, COUNT(DISTINCT country) AS countries
FROM clean_geo
WHERE coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL
  AND coordinates[1] BETWEEN -90 AND 90 AND coordinates[2] BETWEEN -180 AND 180
GROUP BY 1, 2
