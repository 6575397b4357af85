WITH tuples AS (
    SELECT DISTINCT user_name, age, date_joined FROM clean_users
)
SELECT CAST(year(date_joined) AS INTEGER) AS post_year, COUNT(*) AS number_users_joined
FROM tuples GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
