SELECT ind, first_name, last_name, concat_ws(' ', first_name, last_name) AS user_name
FROM user_records
