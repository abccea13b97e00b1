-- Each language's percentage of all stored language rows, rounded half away from zero.
WITH stored AS (
  SELECT DISTINCT language, date_trunc('millisecond', created) AS created
  FROM language_marks WHERE created IS NOT NULL AND language IS NOT NULL AND language <> ''
), c AS (SELECT language, count(*) AS n FROM stored GROUP BY language)
SELECT language, n AS "count",
       CAST((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 10 AS pct
FROM c
