WITH links AS (
    SELECT 'genre_film_work' AS link_table, film_work_id, genre_id AS target_id, []::VARCHAR[] AS role_key,
           false AS ignored, genre_id NOT IN (SELECT id FROM genre) AS missing_target
    FROM genre_film_work
    UNION ALL
    SELECT 'person_film_work', film_work_id, person_id, [role],
           role IS NULL OR role NOT IN ('director', 'actor', 'writer'), person_id NOT IN (SELECT id FROM person)
    FROM person_film_work
), grouped AS (
    SELECT link_table, film_work_id, target_id, film_work_id NOT IN (SELECT id FROM film_work) AS missing_film,
           missing_target, count(*) - count(DISTINCT role_key) AS surplus_rows,
           count(DISTINCT role_key) FILTER (ignored) AS ignored_roles
    FROM links
    GROUP BY link_table, film_work_id, target_id, missing_target
)
FROM grouped WHERE missing_film OR missing_target OR surplus_rows > 0 OR ignored_roles > 0
