-- Every raw status as the flat record; missing ids become -1, missing country 'none'.
SELECT seq, id AS tweet_id, "user".name AS "user", is_retweet,
       coalesce(in_reply_to_user_id, -1) AS reply_user_id, coalesce(quoted_status_id, -1) AS quoted_status_id,
       coalesce(place.country_code, 'none') AS country_code, source, text, lang AS language, received_at AS created
FROM raw_statuses
