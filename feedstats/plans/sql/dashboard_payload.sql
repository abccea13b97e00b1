-- The four charts at as_of = 2024-05-06 03:00:00 UTC, each count also as text.
SELECT *, CAST("count" AS VARCHAR) AS count_text FROM (
WITH types AS (
  SELECT DISTINCT type, date_trunc('millisecond', created) AS created
  FROM type_marks WHERE created IS NOT NULL AND type IS NOT NULL AND type <> ''
), posts AS (
  SELECT date_trunc('millisecond', created) AS created FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY batch_id DESC, seq DESC) AS rn
    FROM post_writes WHERE tweet_id IS NOT NULL) WHERE rn = 1
), platforms AS (
  SELECT platform, max(created) AS ts, count(*) AS n FROM (
    SELECT DISTINCT platform, date_trunc('millisecond', created) AS created
    FROM platform_marks WHERE created IS NOT NULL AND platform IS NOT NULL AND platform <> '')
  GROUP BY platform
), languages AS (
  SELECT language, max(created) AS ts, count(*) AS n FROM (
    SELECT DISTINCT language, date_trunc('millisecond', created) AS created
    FROM language_marks WHERE created IS NOT NULL AND language IS NOT NULL AND language <> '')
  GROUP BY language
)
SELECT 'types' AS chart, type AS label, max(created) AS ts, count(*) AS "count", CAST(NULL AS DOUBLE) AS pct
FROM types
WHERE created >= TIMESTAMPTZ '2024-05-06 02:59:00+00' AND created <= TIMESTAMPTZ '2024-05-06 03:00:00+00'
GROUP BY type
UNION ALL
SELECT 'tweet_count', NULL, max(created), count(*), NULL
FROM posts
WHERE created >= TIMESTAMPTZ '2024-05-06 02:59:00+00' AND created <= TIMESTAMPTZ '2024-05-06 03:00:00+00'
UNION ALL
SELECT 'platform', platform, ts, n, CAST((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 10
FROM platforms
UNION ALL
SELECT 'language', language, ts, n, CAST((2000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) AS DOUBLE) / 10
FROM languages
)
