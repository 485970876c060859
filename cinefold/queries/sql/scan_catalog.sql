WITH cells AS (
    SELECT 'film_work' AS table_name, to_json(t) AS cells FROM film_work t
    UNION ALL SELECT 'genre', to_json(t) FROM genre t
    UNION ALL SELECT 'person', to_json(t) FROM person t
    UNION ALL SELECT 'genre_film_work', to_json(t) FROM genre_film_work t
    UNION ALL SELECT 'person_film_work', to_json(t) FROM person_film_work t
), declared AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('film_work', ['id', 'title', 'description', 'rating', 'modified']),
        ('genre', ['id', 'name', 'modified']),
        ('person', ['id', 'full_name', 'modified']),
        ('genre_film_work', ['film_work_id', 'genre_id']),
        ('person_film_work', ['film_work_id', 'person_id', 'role'])
    ) AS t(table_name, names)
)
SELECT table_name, column_name, count(c.cells) AS row_count,
       count(c.cells) - count(c.cells ->> column_name) AS null_count,
       count(DISTINCT c.cells ->> column_name) AS distinct_count
FROM declared LEFT JOIN cells c USING (table_name)
GROUP BY ALL
