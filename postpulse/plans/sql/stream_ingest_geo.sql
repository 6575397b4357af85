-- source: stream
SELECT ind, country, coordinates, "timestamp" FROM clean_geo
