-- Exact distinct tweet ids per minute of created.
WITH {{decoded_messages}}
SELECT date_trunc('minute', created) AS minute, count(DISTINCT tweet_id) AS posts
FROM decoded WHERE tweet_id IS NOT NULL AND created IS NOT NULL GROUP BY 1
