SELECT ind, latitude, longitude, [latitude, longitude] AS coordinates FROM geo_points
