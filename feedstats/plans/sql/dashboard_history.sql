-- The four charts at every full minute t, each from the messages published up to t.
WITH {{decoded_messages}}, known AS (
  SELECT seq, published_at FROM feed_messages
), refreshes AS (
  SELECT unnest(generate_series(
    date_trunc('minute', min(published_at) + INTERVAL 59999999 MICROSECONDS),
    date_trunc('minute', max(published_at) + INTERVAL 2 MINUTES), INTERVAL 1 MINUTE)) AS refresh FROM known
), posts AS (
  SELECT refresh, arg_max(struct_pack(c := date_trunc('millisecond', created)), seq).c AS created
  FROM refreshes JOIN known ON published_at <= refresh JOIN decoded USING (seq) WHERE tweet_id IS NOT NULL GROUP BY refresh, tweet_id
), marks AS (
  SELECT 'types' AS chart, type AS label, seq, created FROM labelled
  UNION ALL SELECT 'platform', platform, seq, created FROM platformed
  UNION ALL SELECT 'language', language, seq, created FROM decoded
), stored AS (
  SELECT chart, label, date_trunc('millisecond', created) AS created, min(published_at) AS since
  FROM marks JOIN known USING (seq) WHERE created IS NOT NULL AND label <> '' GROUP BY ALL
)
SELECT refresh, chart, label, max(created) AS ts, count(*) AS "count"
FROM refreshes JOIN stored ON since <= refresh AND (chart <> 'types' OR created >= refresh - INTERVAL 60 SECONDS)
GROUP BY refresh, chart, label
UNION ALL
SELECT refresh, 'tweet_count', NULL, max(created), count(created)
FROM refreshes LEFT JOIN (SELECT * FROM posts WHERE created >= refresh - INTERVAL 60 SECONDS) USING (refresh) GROUP BY refresh
