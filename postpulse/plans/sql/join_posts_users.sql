SELECT p.*, u.user_name, u.age, u.date_joined
FROM clean_posts p JOIN clean_users u ON p.ind = u.ind
