-- Stored rows of the tweet_types table: distinct (type, millisecond), rejects dropped.
SELECT DISTINCT type, date_trunc('millisecond', created) AS created
FROM type_marks
WHERE created IS NOT NULL AND type IS NOT NULL AND type <> ''
