stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY batch_id DESC, seq DESC) AS rn
    FROM post_writes WHERE tweet_id IS NOT NULL
  ) WHERE rn = 1
)
