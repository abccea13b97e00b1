-- Statuses whose token list contains an active term's token list as a contiguous run.
WITH {{matched_statuses}}
SELECT seq, id, term_ids FROM matched
