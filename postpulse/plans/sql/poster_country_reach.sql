WITH counts AS (
    SELECT p.poster_name, g.country, COUNT(*) AS n
    FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
    WHERE p.poster_name IS NOT NULL AND g.country IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY poster_name ORDER BY n DESC, country ASC) AS rn,
           SUM(n) OVER (PARTITION BY poster_name) AS total,
           COUNT(*) OVER (PARTITION BY poster_name) AS countries
    FROM counts
)
SELECT poster_name, countries, country AS top_country, n / total AS top_share
FROM ranked WHERE rn = 1
