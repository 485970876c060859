-- Each changed row with every film that it refreshes.
WITH catalog_rows AS {{watched_rows}}
FROM {{changed_since}} JOIN {{film_routes}} USING (source, id)
