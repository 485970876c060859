WITH crews AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS size FROM {{credit_pairs}} QUALIFY size >= 3)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS shared_people,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM crews a JOIN crews b ON a.person_id = b.person_id AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
