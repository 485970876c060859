SELECT *, count(*) OVER (PARTITION BY id) AS versions
FROM {{accepted_submissions}}
QUALIFY submission_id = max(submission_id) OVER (PARTITION BY id)
