-- Strict-rule labels collapsed to (type, millisecond) in [as_of - 60 s, as_of], as_of = 2024-05-06 03:00:00 UTC.
WITH {{decoded_messages}}, strict AS (
  SELECT 'Retweet' AS type, created FROM decoded WHERE is_retweeted = true
  UNION ALL SELECT 'Reply', created FROM decoded WHERE reply_user_id <> -1
  UNION ALL SELECT 'Quote', created FROM decoded WHERE quoted_status_id <> -1
  UNION ALL SELECT 'Regular tweet', created FROM decoded
    WHERE is_retweeted = false AND reply_user_id = -1 AND quoted_status_id = -1
), stored AS (
  SELECT DISTINCT type, date_trunc('millisecond', created) AS created FROM strict WHERE created IS NOT NULL
)
SELECT type, max(created) AS "timestamp", count(*) AS "count" FROM stored
WHERE created >= TIMESTAMPTZ '2024-05-06 02:59:00+00' AND created <= TIMESTAMPTZ '2024-05-06 03:00:00+00'
GROUP BY type
