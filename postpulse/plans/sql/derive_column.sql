SELECT *, CAST(year("timestamp") AS INTEGER) AS post_year FROM clean_geo
