SELECT ind, "timestamp", country FROM geo_points
