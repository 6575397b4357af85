WITH RECURSIVE tagged AS (
    SELECT list_distinct(list_filter(
               list_transform(string_split(tag_list, ','),
                              lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))),
               lambda x: x <> '')) AS tags
    FROM clean_posts WHERE tag_list IS NOT NULL
), edges AS (
    SELECT DISTINCT a AS src, b AS dst
    FROM tagged, unnest(tags) AS ta(a), unnest(tags) AS tb(b)
    WHERE len(tags) > 0
), reach(src, dst) AS (
    SELECT src, dst FROM edges
    UNION
    SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
), labels AS (
    SELECT src AS tag, MIN(dst) AS component FROM reach GROUP BY src
)
SELECT tag, component, COUNT(*) OVER (PARTITION BY component) AS component_size FROM labels
