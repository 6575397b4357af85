-- source: stream
SELECT p.ind, p.sequence_number AS pin_sequence, g.sequence_number AS geo_sequence,
       p.category, p.follower_count, g.country, g."timestamp" AS post_time
FROM clean_posts p JOIN clean_geo g
  ON p.ind = g.ind
 AND g.arrival BETWEEN p.arrival - INTERVAL 10 MINUTE AND p.arrival + INTERVAL 10 MINUTE
