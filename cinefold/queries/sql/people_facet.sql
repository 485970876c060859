WITH lists AS (
    SELECT genre, id, unnest(['directors', 'actors', 'writers']) AS list_name,
           unnest([directors, actors, writers]) AS people
    FROM {{documents_by_genre}}
), counts AS (
    SELECT genre, list_name, p.id AS person_id, count(DISTINCT lists.id) AS doc_count
    FROM lists, unnest(people) AS t(p)
    WHERE p.id IS NOT NULL
    GROUP BY ALL
)
SELECT genre, list_name,
       (row_number() OVER (PARTITION BY genre, list_name ORDER BY doc_count DESC, person_id))::INT AS bucket_no,
       person_id, doc_count
FROM counts
QUALIFY bucket_no <= 10
