-- Needs stored. That collection after all deletes and link edits.
WITH deleted AS (SELECT source, id FROM catalog_edits WHERE action = 'delete'),
last_edits AS (
    FROM catalog_edits
    WHERE source IN ('genre_film_work', 'person_film_work') AND action IN ('insert', 'delete') AND target_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source, id, target_id, if(source = 'person_film_work', role, NULL)
        ORDER BY committed_at DESC, edit_id DESC
    ) = 1
),
all_links AS (
    SELECT 'genre_film_work' AS source, film_work_id AS id, genre_id AS target_id, NULL AS role FROM main.genre_film_work
    UNION ALL SELECT 'person_film_work', film_work_id, person_id, role FROM main.person_film_work
),
edited_links AS (
    FROM all_links l
    ANTI JOIN last_edits e ON (l.source, l.id, l.target_id) = (e.source, e.id, e.target_id)
        AND (l.source = 'genre_film_work' OR l.role IS NOT DISTINCT FROM e.role)
    UNION ALL SELECT source, id, target_id, role FROM last_edits WHERE action = 'insert'
),
genre_film_work AS (SELECT id AS film_work_id, target_id AS genre_id FROM edited_links WHERE source = 'genre_film_work'),
person_film_work AS (
    SELECT id AS film_work_id, target_id AS person_id, role FROM edited_links WHERE source = 'person_film_work'
),
catalog_rows AS (FROM {{watched_rows}} ANTI JOIN deleted USING (source, id)),
touched AS (
    SELECT id FROM last_edits
    UNION SELECT l.id FROM all_links l JOIN deleted d ON l.source = d.source || '_film_work' AND l.target_id = d.id
),
rebuilt AS (FROM {{folded_documents}} SEMI JOIN touched USING (id))
SELECT *, true AS refreshed FROM rebuilt
UNION ALL SELECT *, false FROM stored
    ANTI JOIN rebuilt USING (id)
    ANTI JOIN (FROM deleted WHERE source = 'film_work') USING (id)
