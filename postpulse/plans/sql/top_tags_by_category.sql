WITH pieces AS (
    SELECT category, lower(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS tag
    FROM clean_posts, unnest(string_split(tag_list, ',')) AS t(piece)
    WHERE category IS NOT NULL AND tag_list IS NOT NULL
), counts AS (
    SELECT category, tag, COUNT(*) AS uses FROM pieces WHERE tag <> '' GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY uses DESC, tag ASC) AS rn
    FROM counts
)
SELECT category, CAST(rn AS INTEGER) AS rank, tag, uses FROM ranked WHERE rn <= 5
