-- Per minute and language: stored (distinct language, millisecond) rows.
WITH stored AS (
  SELECT DISTINCT language, date_trunc('millisecond', created) AS created
  FROM language_marks WHERE created IS NOT NULL AND language IS NOT NULL AND language <> ''
)
SELECT date_trunc('minute', created) AS minute, language, count(*) AS "count" FROM stored GROUP BY ALL
