SELECT ind, latitude, longitude, arg_min(country, (distance_m, country)) AS country,
       MIN(distance_m) AS distance_m
FROM (
    SELECT p.ind, p.latitude, p.longitude, k.country,
           CAST(round(2 * 6371000 * asin(sqrt(least(1,
               power(sin(radians(k.latitude - p.latitude) / 2), 2)
               + cos(radians(p.latitude)) * cos(radians(k.latitude))
               * power(sin(radians(k.longitude - p.longitude) / 2), 2))))) AS BIGINT) AS distance_m
    FROM (SELECT DISTINCT ind, latitude, longitude FROM geo_points
          WHERE country IS NULL AND latitude BETWEEN -90 AND 90 AND longitude IS NOT NULL) AS p
    LEFT JOIN (SELECT DISTINCT latitude, longitude, country FROM geo_points
               WHERE country IS NOT NULL AND latitude BETWEEN -90 AND 90
                   AND longitude IS NOT NULL) AS k ON TRUE
)
GROUP BY ind, latitude, longitude
