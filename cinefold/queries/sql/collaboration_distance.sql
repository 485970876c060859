WITH RECURSIVE pairs AS {{credit_pairs}},
reached(id, distance) USING KEY (id) AS (
    SELECT id, 0 FROM person WHERE full_name = 'Dorvath Camp'
    UNION ALL
    SELECT DISTINCT person_id, distance + 1
    FROM (SELECT DISTINCT film_id, distance FROM reached JOIN pairs ON person_id = id)
    JOIN pairs USING (film_id)
    WHERE person_id NOT IN (SELECT id FROM recurring.reached)
)
SELECT id, distance FROM person LEFT JOIN reached USING (id)
