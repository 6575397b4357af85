WITH joined AS (
    SELECT u.age_group, u.user_name, u.date_joined
    FROM clean_posts p JOIN user_groups u ON p.ind = u.ind
), users AS (
    SELECT age_group, COUNT(*) AS users
    FROM (SELECT DISTINCT age_group, user_name, date_joined FROM joined)
    GROUP BY age_group
), posts AS (
    SELECT age_group, COUNT(*) AS posts FROM joined GROUP BY age_group
)
SELECT p.age_group, u.users, p.posts
FROM posts p JOIN users u ON p.age_group IS NOT DISTINCT FROM u.age_group
