-- Matching statuses per active term and minute of arrival.
WITH {{matched_statuses}}
SELECT term_id, date_trunc('minute', received_at) AS minute, count(*) AS statuses
FROM (SELECT unnest(term_ids) AS term_id, received_at FROM matched)
GROUP BY ALL
