_terms AS (
  SELECT term_id, array_to_string(regexp_extract_all(lower(term), '[\p{L}\p{N}_]+'), ' ') AS phrase,
         len(regexp_extract_all(lower(term), '[\p{L}\p{N}_]+')) AS n
  FROM tracked_terms WHERE active
), _tokened AS (
  SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS tok FROM raw_statuses
), _hits AS (
  SELECT s.seq, t.term_id FROM _tokened s JOIN _terms t ON t.n > 0 AND t.n <= len(s.tok)
   AND list_contains([array_to_string(s.tok[i:i + t.n - 1], ' ') FOR i IN range(1, len(s.tok) - t.n + 2)], t.phrase)
), matched AS (
  SELECT s.*, h.term_ids FROM _tokened s
  JOIN (SELECT seq, list_sort(list_distinct(list(term_id))) AS term_ids FROM _hits GROUP BY seq) h USING (seq)
), records AS (
  SELECT seq, id AS tweet_id, "user".name AS "user", is_retweet,
         coalesce(in_reply_to_user_id, -1) AS reply_user_id, coalesce(quoted_status_id, -1) AS quoted_status_id,
         coalesce(place.country_code, 'none') AS country_code, source, text, lang AS language, received_at AS created
  FROM matched
)
