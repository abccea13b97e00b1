-- Stored rows of the languages table: distinct (language, millisecond), rejects dropped.
SELECT DISTINCT language, date_trunc('millisecond', created) AS created
FROM language_marks
WHERE created IS NOT NULL AND language IS NOT NULL AND language <> ''
