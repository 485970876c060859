SELECT film_id AS id, count(*) AS notices, min(received_at) AS first_received, max(received_at) AS last_received
FROM {{traced_notices}}
GROUP BY film_id
