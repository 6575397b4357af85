WITH counts AS (
    SELECT g.country, p.category, COUNT(p.category) AS category_count
    FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
    GROUP BY g.country, p.category
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY country ORDER BY category_count DESC, category ASC NULLS LAST) AS rn
    FROM counts
)
SELECT country, CAST(rn AS INTEGER) AS rank, category, category_count FROM ranked WHERE rn <= 3
