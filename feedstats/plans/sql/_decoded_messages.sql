_raw AS (
  SELECT seq, decode(value) AS v FROM feed_messages
), _obj AS (
  SELECT seq, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v FROM _raw
), decoded AS (
  SELECT seq,
    CASE WHEN json_type(v, '$.tweetId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(v, '$.tweetId') AS BIGINT) END AS tweet_id,
    CASE WHEN json_type(v, '$.user') = 'VARCHAR' THEN json_extract_string(v, '$.user')
         WHEN json_type(v, '$.user') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.user') AS VARCHAR) END AS "user",
    CASE WHEN json_type(v, '$.isRetweet') = 'BOOLEAN' THEN CAST(json_extract(v, '$.isRetweet') AS BOOLEAN) END AS is_retweeted,
    CASE WHEN json_type(v, '$.replyUserId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(v, '$.replyUserId') AS BIGINT) END AS reply_user_id,
    CASE WHEN json_type(v, '$.quotedStatusId') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(v, '$.quotedStatusId') AS BIGINT) END AS quoted_status_id,
    CASE WHEN json_type(v, '$.countryCode') = 'VARCHAR' THEN json_extract_string(v, '$.countryCode') END AS country_code,
    CASE WHEN json_type(v, '$.source') = 'VARCHAR' THEN json_extract_string(v, '$.source') END AS source,
    CASE WHEN json_type(v, '$.text') = 'VARCHAR' THEN json_extract_string(v, '$.text') END AS tweet_text,
    CASE WHEN json_type(v, '$.language') = 'VARCHAR' THEN json_extract_string(v, '$.language') END AS language,
    CASE WHEN json_type(v, '$.created') = 'VARCHAR' THEN try_cast(json_extract_string(v, '$.created') AS TIMESTAMPTZ) END AS created
  FROM _obj
), labelled AS (
  SELECT seq, 'Retweet' AS type, created FROM decoded WHERE is_retweeted = true
  UNION ALL SELECT seq, 'Reply', created FROM decoded WHERE reply_user_id <> -1
  UNION ALL SELECT seq, 'Quote', created FROM decoded WHERE quoted_status_id <> -1
  UNION ALL SELECT seq, 'Regular tweet', created FROM decoded
    WHERE is_retweeted = false OR reply_user_id = -1 OR quoted_status_id = -1
), platformed AS (
  SELECT seq, created, regexp_extract(source, '<a href.*?>(.*)</a>', 1) AS platform FROM decoded
)
