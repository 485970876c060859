WITH loads AS (
    SELECT submission_id, id,
           row_number() OVER (PARTITION BY id ORDER BY submission_id) + (id IN (SELECT id FROM movies))::INT AS version,
           submission_id = max(submission_id) OVER (PARTITION BY id) AS is_last
    FROM {{accepted_submissions}}
)
SELECT submission_id, id,
       CASE WHEN id IS NULL THEN 'rejected' WHEN version = 1 THEN 'created' ELSE 'updated' END AS result,
       version, coalesce(is_last, false) AS is_current
FROM {{submitted_objects}} LEFT JOIN loads USING (submission_id)
