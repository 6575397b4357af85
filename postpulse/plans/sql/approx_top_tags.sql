WITH pieces AS (
    SELECT lower(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS tag
    FROM clean_posts, unnest(string_split(tag_list, ',')) AS t(piece)
    WHERE tag_list IS NOT NULL
), counts AS (
    SELECT tag, COUNT(*) AS uses_estimate FROM pieces WHERE tag <> '' GROUP BY tag
)
SELECT tag, uses_estimate FROM counts
WHERE uses_estimate >= 0.01 * (SELECT SUM(uses_estimate) FROM counts)
