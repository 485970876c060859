WITH RECURSIVE pairs AS (
    SELECT *, count(*) OVER (PARTITION BY person_id) AS films, count(*) OVER (PARTITION BY film_id) AS crew,
           count(DISTINCT person_id) OVER () AS people
    FROM {{credit_pairs}}
), scores(iteration, id, films, score) AS (
    SELECT DISTINCT 0, person_id, films, 1 / people FROM pairs
    UNION ALL
    SELECT iteration + 1, person_id, films, 0.15::DOUBLE / people + 0.85 * sum(received / crew)
    FROM (
        SELECT iteration, film_id, sum(score / pairs.films) AS received
        FROM scores JOIN pairs ON person_id = id
        WHERE iteration < 20
        GROUP BY iteration, film_id
    )
    JOIN pairs USING (film_id)
    GROUP BY iteration, person_id, films, people
)
SELECT id, films, score FROM scores WHERE iteration = 20
