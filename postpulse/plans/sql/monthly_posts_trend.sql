WITH counts AS (
    SELECT p.category, CAST(date_trunc('month', g."timestamp") AS DATE) AS month, COUNT(*) AS posts
    FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
    WHERE g."timestamp" IS NOT NULL AND p.category IS NOT NULL
    GROUP BY 1, 2
)
SELECT category, month, posts,
       SUM(posts) OVER (PARTITION BY category ORDER BY month
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_posts
FROM counts
