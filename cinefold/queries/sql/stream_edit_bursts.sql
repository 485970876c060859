WITH gaps AS (
    SELECT *, epoch_us(modified) - epoch_us(lag(modified) OVER (PARTITION BY source, id ORDER BY modified)) AS gap
    FROM (SELECT DISTINCT * FROM change_notices WHERE modified IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY source, id ORDER BY modified) AS burst FROM gaps
)
SELECT source, id, min(modified) AS first_modified, max(modified) AS last_modified, count(*) AS notices
FROM numbered
GROUP BY source, id, burst
