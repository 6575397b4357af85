SELECT * FROM user_groups
