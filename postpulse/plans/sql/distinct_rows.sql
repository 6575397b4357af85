SELECT DISTINCT user_name, age, date_joined FROM clean_users
