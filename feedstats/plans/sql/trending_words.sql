-- Per hour, the ten words whose share of the stored posts rose most over the hour before.
WITH {{stored_posts}}, texts AS (
  SELECT date_trunc('hour', created) AS hour,
         regexp_replace(regexp_replace(tweet_text, 'https?://\S*', ' ', 'g'), '@[\p{L}\p{N}_]*', ' ', 'g') AS plain
  FROM stored WHERE created IS NOT NULL
), totals AS (
  SELECT hour, count(*) AS total FROM texts GROUP BY hour
), words AS (
  SELECT hour, unnest(list_distinct(regexp_extract_all(lower(plain), '[\p{L}\p{N}_]+'))) AS word FROM texts
), counts AS (
  SELECT hour, word, count(*) AS posts FROM words WHERE word <> 'rt' GROUP BY ALL
), shares AS (
  SELECT c.hour, c.word, c.posts, t.total, coalesce(b.posts, 0) AS before, tb.total AS total_before
  FROM counts c JOIN totals t ON t.hour = c.hour
  JOIN totals tb ON tb.hour = c.hour - INTERVAL 1 HOUR
  LEFT JOIN counts b ON b.hour = c.hour - INTERVAL 1 HOUR AND b.word = c.word
)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY posts * total_before - before * total DESC, word) AS INTEGER) AS rank,
       word, posts, posts / total - before / total_before AS rise
FROM shares WHERE posts * total_before > before * total
QUALIFY rank <= 10
