WITH catalog_rows AS {{watched_rows}}
FROM {{folded_documents}}
WHERE id IN (
    SELECT film_id FROM catalog_rows JOIN {{film_routes}} USING (source, id)
    WHERE modified > TIMESTAMPTZ '2000-01-01 00:00:00+00'
)
