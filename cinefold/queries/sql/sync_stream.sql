WITH rebuilt AS (FROM {{build_documents}} WHERE id IN (SELECT film_id FROM {{traced_notices}}))
SELECT *, true AS refreshed FROM rebuilt
UNION ALL SELECT *, false FROM movies ANTI JOIN rebuilt USING (id)
