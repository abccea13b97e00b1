-- Per store table and hour of created: rows written, rejected, and held after resolution.
WITH dims AS (
  SELECT 'tweet_types' AS table_name, created, type AS v FROM type_marks
  UNION ALL SELECT 'platform_types', created, platform FROM platform_marks
  UNION ALL SELECT 'languages', created, language FROM language_marks
), dim_written AS (
  SELECT table_name, date_trunc('hour', created) AS hour, count(*) AS written_rows,
         count(*) FILTER (WHERE created IS NULL OR v IS NULL OR v = '') AS rejected_rows
  FROM dims GROUP BY ALL
), dim_held AS (
  SELECT table_name, date_trunc('hour', created) AS hour, count(*) AS stored_rows FROM (
    SELECT DISTINCT table_name, v, date_trunc('millisecond', created) AS created FROM dims
    WHERE created IS NOT NULL AND v IS NOT NULL AND v <> '') GROUP BY ALL
), post_written AS (
  SELECT 'posts' AS table_name, date_trunc('hour', created) AS hour, count(*) AS written_rows,
         count(*) FILTER (WHERE tweet_id IS NULL) AS rejected_rows
  FROM post_writes GROUP BY ALL
), post_held AS (
  SELECT 'posts' AS table_name, date_trunc('hour', created) AS hour, count(*) AS stored_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY batch_id DESC, seq DESC) AS rn
    FROM post_writes WHERE tweet_id IS NOT NULL) WHERE rn = 1 GROUP BY ALL
), written AS (SELECT * FROM dim_written UNION ALL SELECT * FROM post_written),
held AS (SELECT * FROM dim_held UNION ALL SELECT * FROM post_held)
SELECT coalesce(w.table_name, h.table_name) AS table_name, coalesce(w.hour, h.hour) AS hour,
       coalesce(w.written_rows, 0) AS written_rows, coalesce(w.rejected_rows, 0) AS rejected_rows,
       coalesce(h.stored_rows, 0) AS stored_rows
FROM written w FULL JOIN held h ON w.table_name = h.table_name AND w.hour IS NOT DISTINCT FROM h.hour
