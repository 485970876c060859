WITH judged AS (
    SELECT submission_id, batch_id, id, submission_id IN (SELECT submission_id FROM {{validate_documents}}) AS fails
    FROM {{submitted_objects}} LEFT JOIN {{accepted_submissions}} USING (submission_id)
), loads AS (
    SELECT *, id IS NOT NULL AND NOT bool_or(fails) OVER (PARTITION BY batch_id) AS loaded FROM judged
)
SELECT batch_id, if(bool_or(fails), 'aborted', 'loaded') AS status, count(*) AS submissions,
       count(*) FILTER (fails) AS invalid, count(*) FILTER (loaded) AS accepted,
       count(*) FILTER (submission_id IN (SELECT max(submission_id) FROM loads WHERE loaded GROUP BY id)) AS surviving
FROM loads
GROUP BY batch_id
