SELECT ind, category, poster_name, follower_count, unique_id,
       CAST(row_number() OVER (
           PARTITION BY category
           ORDER BY follower_count DESC NULLS LAST, poster_name ASC NULLS LAST,
                    ind ASC NULLS FIRST, unique_id ASC NULLS FIRST) AS INTEGER) AS rank
FROM clean_posts
