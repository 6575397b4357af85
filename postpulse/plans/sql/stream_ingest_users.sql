-- source: stream
SELECT ind, user_name, age, date_joined FROM clean_users
