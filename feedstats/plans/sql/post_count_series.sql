-- Per-minute stored posts by created, from the first to the last minute, 0 when empty.
WITH posts AS (
  SELECT date_trunc('millisecond', created) AS created FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY batch_id DESC, seq DESC) AS rn
    FROM post_writes WHERE tweet_id IS NOT NULL) WHERE rn = 1 AND created IS NOT NULL
), c AS (SELECT date_trunc('minute', created) AS minute, count(*) AS n FROM posts GROUP BY 1),
r AS (SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute
      FROM c HAVING count(*) > 0)
SELECT r.minute, CAST(coalesce(c.n, 0) AS BIGINT) AS "count" FROM r LEFT JOIN c USING (minute)
