-- Stored and rejected rows per store table when rebuilt from the whole topic log.
WITH {{decoded_messages}}, rejects AS (
  SELECT seq, 'posts' AS table_name FROM decoded WHERE tweet_id IS NULL
  UNION ALL SELECT DISTINCT seq, 'tweet_types' FROM labelled WHERE created IS NULL
  UNION ALL SELECT seq, 'platform_types' FROM platformed WHERE created IS NULL OR platform IS NULL OR platform = ''
  UNION ALL SELECT seq, 'languages' FROM decoded WHERE created IS NULL OR language IS NULL OR language = ''
), stored AS (
  SELECT 'posts' AS table_name, count(DISTINCT tweet_id) AS n FROM decoded
  UNION ALL SELECT 'tweet_types', count(*) FROM (
    SELECT DISTINCT type, date_trunc('millisecond', created) FROM labelled WHERE created IS NOT NULL)
  UNION ALL SELECT 'platform_types', count(*) FROM (
    SELECT DISTINCT platform, date_trunc('millisecond', created) FROM platformed
    WHERE created IS NOT NULL AND platform IS NOT NULL AND platform <> '')
  UNION ALL SELECT 'languages', count(*) FROM (
    SELECT DISTINCT language, date_trunc('millisecond', created) FROM decoded
    WHERE created IS NOT NULL AND language IS NOT NULL AND language <> '')
)
SELECT s.table_name, s.n AS stored_rows,
       (SELECT count(*) FROM rejects r WHERE r.table_name = s.table_name) AS rejected_rows
FROM stored s
