SELECT f.id, role, if(person_id IS NULL, NULL, struct_pack(id := p.id, name := p.full_name)) AS person
FROM film_work f LEFT JOIN person_film_work ON film_work_id = f.id LEFT JOIN person p ON p.id = person_id
