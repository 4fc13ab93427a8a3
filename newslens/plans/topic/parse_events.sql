WITH
-- include messages
SELECT
    msg_offset, article_id, tweet_id, theme, source_country, keyword, title, text, url, created_at,
    published_at, lang, source, provider, event_time, concat_ws(' ', title, text) AS analysis_text
FROM messages
