WITH RECURSIVE pairs AS {{credit_pairs}},
labelled(id, component_id) USING KEY (id) AS (
    SELECT id, id FROM film_work
    UNION ALL
    SELECT p.film_id, min(offer)
    FROM (
        SELECT person_id, min(component_id) AS offer FROM labelled JOIN pairs ON film_id = id GROUP BY person_id
    )
    JOIN pairs p USING (person_id)
    JOIN recurring.labelled known ON known.id = p.film_id
    WHERE offer < known.component_id
    GROUP BY p.film_id
)
SELECT id, component_id, count(*) OVER (PARTITION BY component_id) AS component_films FROM labelled
