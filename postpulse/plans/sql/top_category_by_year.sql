WITH counts AS (
    SELECT CAST(year(g."timestamp") AS INTEGER) AS post_year, p.category,
           COUNT(p.category) AS category_count
    FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
    WHERE year(g."timestamp") BETWEEN 2018 AND 2022
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY post_year ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
    FROM counts
)
SELECT post_year, category, category_count FROM ranked WHERE rn = 1
