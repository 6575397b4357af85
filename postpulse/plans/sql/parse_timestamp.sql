SELECT ind, "timestamp", try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS parsed FROM geo_points
