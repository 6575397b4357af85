SELECT ind, "timestamp", CAST(year("timestamp") AS INTEGER) AS year FROM clean_geo
