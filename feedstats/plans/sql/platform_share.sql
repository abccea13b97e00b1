-- Each platform's percentage of all stored platform rows, rounded half away from zero.
WITH stored AS (
  SELECT DISTINCT platform, date_trunc('millisecond', created) AS created
  FROM platform_marks WHERE created IS NOT NULL AND platform IS NOT NULL AND platform <> ''
), c AS (SELECT platform, count(*) AS n FROM stored GROUP BY platform)
SELECT platform, n AS "count",
       CAST((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 10 AS pct
FROM c
