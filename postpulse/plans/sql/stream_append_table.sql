-- source: stream
SELECT ind, first_name, last_name, age, date_joined FROM stream_user
