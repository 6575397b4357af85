SELECT ind, user_name, age, strftime(date_joined, '%Y-%m-%d %H:%M:%S') AS date_joined
FROM clean_users
