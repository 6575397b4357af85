WITH counts AS (
    SELECT poster_name, category, COUNT(*) AS posts FROM clean_posts
    WHERE poster_name IS NOT NULL AND category IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY poster_name ORDER BY posts DESC, category) AS rn,
           COUNT(*) OVER (PARTITION BY poster_name) AS categories,
           SUM(posts) OVER (PARTITION BY poster_name) AS total
    FROM counts
)
SELECT poster_name, categories, category AS main_category, posts / total AS main_share
FROM ranked WHERE rn = 1
