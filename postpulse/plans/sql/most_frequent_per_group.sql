WITH counts AS (
    SELECT category, is_image_or_video, COUNT(is_image_or_video) AS kind_count
    FROM clean_posts GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY category ORDER BY kind_count DESC, is_image_or_video ASC NULLS LAST) AS rn
    FROM counts
)
SELECT category, is_image_or_video, kind_count FROM ranked WHERE rn = 1
