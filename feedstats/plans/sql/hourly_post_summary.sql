-- Stored posts per hour, platform, language and country, with those of each overlapping type.
WITH {{stored_posts}}
SELECT date_trunc('hour', created) AS hour, regexp_extract(source, '<a href.*?>(.*)</a>', 1) AS platform, language, country_code,
       count(*) AS posts,
       count(*) FILTER (WHERE is_retweeted) AS retweets,
       count(*) FILTER (WHERE reply_user_id <> -1) AS replies,
       count(*) FILTER (WHERE quoted_status_id <> -1) AS quotes
FROM stored GROUP BY 1, 2, 3, 4
