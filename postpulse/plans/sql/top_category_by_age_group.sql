WITH counts AS (
    SELECT u.age_group, p.category, COUNT(p.category) AS category_count
    FROM clean_posts p JOIN user_groups u ON p.ind = u.ind
    GROUP BY u.age_group, p.category
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY age_group ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
    FROM counts
)
SELECT age_group, category, category_count FROM ranked WHERE rn = 1
