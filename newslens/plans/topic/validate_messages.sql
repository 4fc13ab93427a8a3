WITH
-- include messages
SELECT
    msg_offset,
    event_time,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN intact IS NULL THEN 'bad_utf8'
        WHEN payload IS NULL THEN 'not_object'
        WHEN concat(article_id, url, tweet_id) = '' THEN 'no_id'
        WHEN NOT regexp_matches(concat(title, text), '\p{L}') THEN 'no_text'
        ELSE 'ok'
    END AS verdict
FROM messages
