WITH triples AS (
    SELECT DISTINCT p.poster_name, p.ind, g."timestamp" AS ts
    FROM clean_posts p JOIN clean_geo g ON p.ind = g.ind
    WHERE p.poster_name IS NOT NULL AND g."timestamp" IS NOT NULL
), gaps AS (
    SELECT poster_name,
           epoch(ts) - epoch(lag(ts) OVER (PARTITION BY poster_name ORDER BY ts)) AS gap
    FROM triples
), medians AS (
    SELECT poster_name, quantile_disc(gap, 0.5) AS gap FROM gaps
    WHERE gap IS NOT NULL GROUP BY poster_name
), summary AS (
    SELECT poster_name, COUNT(*) AS posts, MIN(ts) AS first_post, MAX(ts) AS last_post
    FROM triples GROUP BY poster_name
)
SELECT s.poster_name, s.posts, s.first_post, s.last_post,
       CAST(m.gap AS DOUBLE) / 86400.0 AS median_gap_days
FROM summary s LEFT JOIN medians m ON s.poster_name = m.poster_name
