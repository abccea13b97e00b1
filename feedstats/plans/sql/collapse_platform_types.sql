-- Stored rows of the platform_types table: distinct (platform, millisecond), rejects dropped.
SELECT DISTINCT platform, date_trunc('millisecond', created) AS created
FROM platform_marks
WHERE created IS NOT NULL AND platform IS NOT NULL AND platform <> ''
