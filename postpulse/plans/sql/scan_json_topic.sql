SELECT country, ind, latitude, longitude, "timestamp",
       CAST(CAST('0x' || substr(md5(CAST(ind AS VARCHAR)), 1, 15) AS BIGINT) % 2 AS INTEGER) AS partition
FROM geo_points
