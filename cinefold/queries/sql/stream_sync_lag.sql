SELECT source, to_timestamp(floor(epoch(modified) / 3600) * 3600) AS hour_start, count(*) AS notices,
       count(*) FILTER (lag > 60) AS late_notices, avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(modified)) / 1e6 AS lag FROM change_notices)
WHERE modified IS NOT NULL
GROUP BY ALL
