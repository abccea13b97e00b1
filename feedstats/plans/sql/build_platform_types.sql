-- platform_types from the topic: distinct (platform, millisecond), NULL/empty keys rejected.
WITH {{decoded_messages}}
SELECT DISTINCT platform, date_trunc('millisecond', created) AS created FROM platformed
WHERE created IS NOT NULL AND platform IS NOT NULL AND platform <> ''
