-- Stored posts with created in [as_of - 60 s, as_of], as_of = 2024-05-06 03:00:00 UTC; one row.
WITH posts AS (
  SELECT date_trunc('millisecond', created) AS created FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY batch_id DESC, seq DESC) AS rn
    FROM post_writes WHERE tweet_id IS NOT NULL) WHERE rn = 1
)
SELECT max(created) AS "timestamp", count(*) AS "count"
FROM posts
WHERE created >= TIMESTAMPTZ '2024-05-06 02:59:00+00' AND created <= TIMESTAMPTZ '2024-05-06 03:00:00+00'
