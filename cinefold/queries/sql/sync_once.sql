WITH refreshed AS (FROM {{build_documents}} WHERE id IN (SELECT film_id FROM {{traced_changes}}))
SELECT *, if(id IN (SELECT id FROM movies), 'replaced', 'inserted') AS action FROM refreshed
UNION ALL SELECT *, 'kept' FROM movies WHERE id NOT IN (SELECT id FROM refreshed)
