FROM film_work WHERE id IN (SELECT film_id FROM {{traced_notices}})
