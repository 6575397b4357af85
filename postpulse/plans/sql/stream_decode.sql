-- source: stream
SELECT ind, "timestamp", latitude, longitude, country FROM stream_geo
