SELECT person_id, first_name, last_name, date_joined, events, records
FROM (
    WITH RECURSIVE records AS (
        SELECT ind, NULLIF(first_name, '') AS first_name, NULLIF(last_name, '') AS last_name,
               try_strptime(date_joined, '%Y-%m-%d %H:%M:%S') AS date_joined
        FROM user_records
    ),
    links AS (
        SELECT DISTINCT a.ind AS src, b.ind AS dst
        FROM records AS a JOIN records AS b ON a.date_joined = b.date_joined
            AND (a.first_name = b.first_name OR a.last_name = b.last_name)
            AND COALESCE(a.first_name = b.first_name, TRUE)
            AND COALESCE(a.last_name = b.last_name, TRUE)
    ),
    reached AS (
        SELECT DISTINCT ind, ind AS other FROM records
        UNION
        SELECT reached.ind, links.dst FROM reached JOIN links ON reached.other = links.src
    ),
    people AS (SELECT ind, MIN(other) AS person_id FROM reached GROUP BY ind),
    named AS (SELECT * FROM records JOIN people USING (ind)),
    firsts AS (
        SELECT person_id, first_name FROM named WHERE first_name IS NOT NULL
        GROUP BY person_id, first_name
        QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY COUNT(*) DESC, first_name) = 1
    ),
    lasts AS (
        SELECT person_id, last_name FROM named WHERE last_name IS NOT NULL
        GROUP BY person_id, last_name
        QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY COUNT(*) DESC, last_name) = 1
    )
    SELECT * FROM (
        SELECT person_id, MIN(date_joined) AS date_joined, COUNT(DISTINCT ind) AS events,
               COUNT(*) AS records
        FROM named GROUP BY person_id
    ) LEFT JOIN firsts USING (person_id) LEFT JOIN lasts USING (person_id)
)
