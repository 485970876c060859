-- Each submission once, with its body as JSON if that is an object.
SELECT submission_id, batch_id, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS doc
FROM (SELECT DISTINCT * FROM raw_documents)
