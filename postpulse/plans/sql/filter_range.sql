SELECT * FROM clean_geo WHERE year("timestamp") BETWEEN 2018 AND 2022
