-- Per hour of arrival and active term: matching statuses and share of the hour's matching statuses.
WITH {{matched_statuses}}, per_term AS (
  SELECT date_trunc('hour', received_at) AS hour, unnest(term_ids) AS term_id FROM matched
), t AS (SELECT hour, term_id, count(*) AS statuses FROM per_term GROUP BY ALL),
h AS (SELECT date_trunc('hour', received_at) AS hour, count(*) AS n FROM matched GROUP BY 1)
SELECT t.hour, t.term_id, t.statuses, CAST((2000 * t.statuses + h.n) // (2 * h.n) AS DOUBLE) / 10 AS pct
FROM t JOIN h USING (hour)
