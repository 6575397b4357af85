WITH numbered AS (
    SELECT row_number() OVER (ORDER BY
        "index" ASC NULLS FIRST, unique_id ASC NULLS FIRST, title ASC NULLS FIRST,
        description ASC NULLS FIRST, poster_name ASC NULLS FIRST,
        follower_count ASC NULLS FIRST, tag_list ASC NULLS FIRST,
        is_image_or_video ASC NULLS FIRST, image_src ASC NULLS FIRST,
        downloaded ASC NULLS FIRST, save_location ASC NULLS FIRST,
        category ASC NULLS FIRST) - 1 AS position, *
    FROM pin_posts
)
SELECT * EXCLUDE (position) FROM numbered WHERE position >= 100 AND position < 110
