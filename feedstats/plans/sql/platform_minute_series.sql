-- Per minute and platform: stored (distinct platform, millisecond) rows.
WITH stored AS (
  SELECT DISTINCT platform, date_trunc('millisecond', created) AS created
  FROM platform_marks WHERE created IS NOT NULL AND platform IS NOT NULL AND platform <> ''
)
SELECT date_trunc('minute', created) AS minute, platform, count(*) AS "count" FROM stored GROUP BY ALL
