-- Label count and latest time per type over every message with a time, unmerged.
WITH {{decoded_messages}}
SELECT type, date_trunc('millisecond', max(created)) AS "timestamp", count(*) AS "count"
FROM labelled WHERE created IS NOT NULL GROUP BY type
