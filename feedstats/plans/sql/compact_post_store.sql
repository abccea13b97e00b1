-- Compacted post table: last write per tweet id by (batch_id, seq); created cut to the millisecond.
SELECT tweet_id, "user", is_retweeted, reply_user_id, quoted_status_id, country_code,
       source, tweet_text, language, date_trunc('millisecond', created) AS created
FROM (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY batch_id DESC, seq DESC) AS rn
  FROM post_writes WHERE tweet_id IS NOT NULL
) WHERE rn = 1
