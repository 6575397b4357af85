-- source: stream
SELECT p.ind, p.sequence_number AS pin_sequence, g.sequence_number AS geo_sequence,
       u.sequence_number AS user_sequence, p.category, p.follower_count, g.country,
       g."timestamp" AS post_time, u.user_name, u.age
FROM clean_posts p
JOIN clean_geo g
  ON p.ind = g.ind
 AND g.arrival BETWEEN p.arrival - INTERVAL 10 MINUTE AND p.arrival + INTERVAL 10 MINUTE
JOIN clean_users u
  ON p.ind = u.ind
 AND u.arrival BETWEEN p.arrival - INTERVAL 10 MINUTE AND p.arrival + INTERVAL 10 MINUTE
 AND u.arrival BETWEEN g.arrival - INTERVAL 10 MINUTE AND g.arrival + INTERVAL 10 MINUTE
