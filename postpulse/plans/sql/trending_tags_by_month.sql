SELECT * FROM (
    WITH tag_months AS (
        SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, tag, COUNT(DISTINCT ind) AS uses
        FROM (
            SELECT ind, "timestamp",
                   lower(regexp_replace(unnest(string_split(tag_list, ',')), '^\s+|\s+$', '', 'g')) AS tag
            FROM clean_posts JOIN clean_geo USING (ind) WHERE "timestamp" IS NOT NULL
        )
        WHERE tag <> '' GROUP BY ALL
    )
SELECT month, CAST(rank AS INTEGER) AS rank, tag, uses, previous_uses, uses - previous_uses AS growth
FROM (
    SELECT u.month, u.tag, u.uses, COALESCE(p.uses, 0) AS previous_uses,
           row_number() OVER (PARTITION BY u.month ORDER BY u.uses - COALESCE(p.uses, 0) DESC,
                              u.uses DESC, u.tag) AS rank
    FROM tag_months AS u
    LEFT JOIN tag_months AS p ON p.tag = u.tag AND u.month = p.month + INTERVAL 1 MONTH
    WHERE u.month > (SELECT MIN(month) FROM tag_months) AND u.uses > COALESCE(p.uses, 0)
)
WHERE rank <= 10
)
