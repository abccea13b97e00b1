-- Per hour of publishing and store table: messages, and those that the table rejects.
WITH {{decoded_messages}}, rejects AS (
  SELECT seq, 'posts' AS table_name FROM decoded WHERE tweet_id IS NULL
  UNION ALL SELECT DISTINCT seq, 'tweet_types' FROM labelled WHERE created IS NULL
  UNION ALL SELECT seq, 'platform_types' FROM platformed WHERE created IS NULL OR platform IS NULL OR platform = ''
  UNION ALL SELECT seq, 'languages' FROM decoded WHERE created IS NULL OR language IS NULL OR language = ''
), hours AS (
  SELECT date_trunc('hour', published_at) AS hour, count(*) AS messages FROM feed_messages GROUP BY 1
), rejected AS (
  SELECT date_trunc('hour', published_at) AS hour, table_name, count(*) AS rejected FROM rejects JOIN feed_messages USING (seq) GROUP BY 1, 2
)
SELECT hour, table_name, messages, coalesce(rejected, 0) AS rejected, coalesce(rejected, 0) / messages AS reject_rate
FROM hours CROSS JOIN (VALUES ('posts'), ('tweet_types'), ('platform_types'), ('languages')) AS t(table_name)
LEFT JOIN rejected USING (hour, table_name)
