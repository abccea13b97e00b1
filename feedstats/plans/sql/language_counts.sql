-- All-time stored rows and latest time per language.
WITH stored AS (
  SELECT DISTINCT language, date_trunc('millisecond', created) AS created
  FROM language_marks WHERE created IS NOT NULL AND language IS NOT NULL AND language <> ''
)
SELECT language, max(created) AS "timestamp", count(*) AS "count" FROM stored GROUP BY language
