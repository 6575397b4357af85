SELECT ind, category, poster_name FROM clean_posts
