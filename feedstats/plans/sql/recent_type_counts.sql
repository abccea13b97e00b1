-- Stored type rows per type in [as_of - 60 s, as_of], as_of = 2024-05-06 03:00:00 UTC.
WITH stored AS (
  SELECT DISTINCT type, date_trunc('millisecond', created) AS created
  FROM type_marks WHERE created IS NOT NULL AND type IS NOT NULL AND type <> ''
)
SELECT type, max(created) AS "timestamp", count(*) AS "count"
FROM stored
WHERE created >= TIMESTAMPTZ '2024-05-06 02:59:00+00' AND created <= TIMESTAMPTZ '2024-05-06 03:00:00+00'
GROUP BY type
