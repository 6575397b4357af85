SELECT u.age_group, p.*, u.user_name, u.age, u.date_joined
FROM clean_posts p JOIN user_groups u ON p.ind = u.ind
