-- Tracked statuses typed, collapsed to (type, millisecond), counted over [as_of - 60 s, as_of].
WITH {{matched_statuses}}, labelled AS (
  SELECT 'Retweet' AS type, created FROM records WHERE is_retweet = true
  UNION ALL SELECT 'Reply', created FROM records WHERE reply_user_id <> -1
  UNION ALL SELECT 'Quote', created FROM records WHERE quoted_status_id <> -1
  UNION ALL SELECT 'Regular tweet', created FROM records
    WHERE is_retweet = false OR reply_user_id = -1 OR quoted_status_id = -1
), stored AS (
  SELECT DISTINCT type, date_trunc('millisecond', created) AS created FROM labelled WHERE created IS NOT NULL
)
SELECT type, max(created) AS "timestamp", count(*) AS "count" FROM stored
WHERE created >= TIMESTAMPTZ '2024-05-06 02:59:00+00' AND created <= TIMESTAMPTZ '2024-05-06 03:00:00+00'
GROUP BY type
