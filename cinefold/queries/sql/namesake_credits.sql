SELECT film_work_id, role, full_name, list_sort(list(DISTINCT person_id)) AS person_ids
FROM person_film_work JOIN person p ON p.id = person_id JOIN film_work f ON f.id = film_work_id
WHERE role IN ('director', 'actor', 'writer') AND full_name IS NOT NULL
GROUP BY film_work_id, role, full_name
HAVING count(DISTINCT person_id) > 1
