SELECT ind, age,
       TRY_CAST(NULLIF(regexp_extract(age, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS parsed
FROM user_records
