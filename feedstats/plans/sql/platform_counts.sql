-- All-time stored rows and latest time per platform.
WITH stored AS (
  SELECT DISTINCT platform, date_trunc('millisecond', created) AS created
  FROM platform_marks WHERE created IS NOT NULL AND platform IS NOT NULL AND platform <> ''
)
SELECT platform, max(created) AS "timestamp", count(*) AS "count" FROM stored GROUP BY platform
