-- One row per (message, label); Regular only when neither retweet, reply nor quote.
WITH {{decoded_messages}}
SELECT seq, 'Retweet' AS type, created FROM decoded WHERE is_retweeted = true
UNION ALL SELECT seq, 'Reply', created FROM decoded WHERE reply_user_id <> -1
UNION ALL SELECT seq, 'Quote', created FROM decoded WHERE quoted_status_id <> -1
UNION ALL SELECT seq, 'Regular tweet', created FROM decoded
  WHERE is_retweeted = false AND reply_user_id = -1 AND quoted_status_id = -1
