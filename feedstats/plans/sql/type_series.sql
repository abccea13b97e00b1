-- Per-minute stored type rows, one column per type (NULL when none), stacked.
WITH stored AS (
  SELECT DISTINCT type, date_trunc('millisecond', created) AS created
  FROM type_marks WHERE created IS NOT NULL AND type IS NOT NULL AND type <> ''
), m AS (
  SELECT date_trunc('minute', created) AS minute,
         CAST(sum(CASE WHEN type = 'Regular tweet' THEN 1 END) AS BIGINT) AS regular,
         CAST(sum(CASE WHEN type = 'Retweet' THEN 1 END) AS BIGINT) AS retweet,
         CAST(sum(CASE WHEN type = 'Reply' THEN 1 END) AS BIGINT) AS reply,
         CAST(sum(CASE WHEN type = 'Quote' THEN 1 END) AS BIGINT) AS quote
  FROM stored GROUP BY 1
)
SELECT minute, regular, retweet, reply, quote,
       coalesce(regular, 0) + coalesce(retweet, 0) + coalesce(reply, 0) + coalesce(quote, 0) AS stack_total
FROM m
