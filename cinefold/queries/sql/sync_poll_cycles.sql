WITH marks_1 AS {{current_marks}},
cycle_1 AS (
    WITH marks AS (FROM marks_1),
         visible_updates AS (FROM row_updates WHERE committed_at < TIMESTAMPTZ '2025-07-02 00:00:00+00')
    FROM {{polled_documents}}
), marks_2 AS (
    SELECT source, max(mark) AS mark FROM (FROM marks_1 UNION ALL SELECT source, modified FROM cycle_1) GROUP BY source
), cycle_2 AS (
    WITH marks AS (FROM marks_2),
         visible_updates AS (FROM row_updates WHERE committed_at < TIMESTAMPTZ '2025-07-03 00:00:00+00')
    FROM {{polled_documents}}
), marks_3 AS (
    SELECT source, max(mark) AS mark FROM (FROM marks_2 UNION ALL SELECT source, modified FROM cycle_2) GROUP BY source
), cycle_3 AS (
    WITH marks AS (FROM marks_3), visible_updates AS (FROM row_updates)
    FROM {{polled_documents}}
)
FROM (
    SELECT *, 0 AS last_cycle FROM movies
    UNION ALL SELECT * EXCLUDE (source, modified), 1 FROM cycle_1
    UNION ALL SELECT * EXCLUDE (source, modified), 2 FROM cycle_2
    UNION ALL SELECT * EXCLUDE (source, modified), 3 FROM cycle_3
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_cycle DESC) = 1
