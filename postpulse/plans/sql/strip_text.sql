SELECT "index", save_location, replace(save_location, 'Local save in ', '') AS stripped
FROM pin_posts
