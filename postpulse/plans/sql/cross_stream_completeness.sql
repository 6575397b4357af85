WITH messages AS (
    SELECT approximate_arrival_timestamp AS arrival, regexp_extract(stream_name, '[a-z]+$') AS part,
           CASE WHEN json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT'
                THEN decode(data) END AS record
    FROM stream_messages
), found AS (
    SELECT arrival, part,
           json_extract(record, CASE part WHEN 'pin' THEN '$.index' ELSE '$.ind' END) AS id
    FROM messages
), events AS (
    SELECT CAST(id AS BIGINT) AS ind, date_trunc('hour', min(arrival)) AS hour_start,
           list_sort(list(DISTINCT part)) AS parts
    FROM found WHERE json_type(id) IN ('UBIGINT', 'BIGINT') GROUP BY 1
)
SELECT hour_start, count(*) AS events, count_if(len(parts) = 3) AS complete,
       count_if(parts = ['geo', 'user']) AS missing_post,
       count_if(parts = ['pin', 'user']) AS missing_location,
       count_if(parts = ['geo', 'pin']) AS missing_user,
       count_if(len(parts) = 1) AS missing_two
FROM events GROUP BY 1
