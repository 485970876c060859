-- Needs visible_updates. The watched rows after the last write to each.
WITH winners AS (
    SELECT source, id,
           if(source = 'film_work', title, NULL) AS title,
           if(source = 'film_work', description, NULL) AS description,
           if(source = 'film_work', rating, NULL) AS rating,
           if(source = 'film_work', NULL, name) AS name,
           modified, update_id
    FROM visible_updates
    WHERE source IN ('film_work', 'genre', 'person')
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY committed_at DESC, update_id DESC) = 1
)
FROM winners
UNION ALL SELECT *, NULL FROM {{watched_rows}} ANTI JOIN winners USING (source, id)
