-- Tweet ids delivered at least twice: deliveries, log span and distinct languages.
WITH {{decoded_messages}}
SELECT tweet_id, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT language) AS languages
FROM decoded WHERE tweet_id IS NOT NULL GROUP BY tweet_id HAVING count(*) >= 2
