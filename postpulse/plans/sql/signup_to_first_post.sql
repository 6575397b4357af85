WITH users AS (
    SELECT DISTINCT ind, user_name, date_joined FROM clean_users WHERE date_joined IS NOT NULL
), firsts AS (
    SELECT u.user_name, u.date_joined, MIN(g."timestamp") AS first_post
    FROM users u JOIN clean_geo g ON u.ind = g.ind
    WHERE g."timestamp" IS NOT NULL
    GROUP BY 1, 2
)
SELECT user_name, date_joined, first_post,
       CAST(floor((epoch(first_post) - epoch(date_joined)) / 86400) AS INTEGER) AS days_to_first_post
FROM firsts
