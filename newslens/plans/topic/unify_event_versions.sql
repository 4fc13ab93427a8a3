WITH
-- include messages,
spellings AS (
    SELECT *, coalesce(nullif(published_at, ''), nullif(created_at, '')) AS spelling FROM messages
),
-- include instants
SELECT
    msg_offset,
    coalesce(nullif(article_id, ''), nullif(url, ''), nullif(tweet_id, '')) AS event_id,
    CASE WHEN concat(article_id, url) = '' THEN 'post' ELSE 'article' END AS kind,
    coalesce(nullif(theme, ''), nullif(keyword, '')) AS subject,
    coalesce(nullif(title, ''), nullif(text, '')) AS headline,
    instant AS published_ts,
    list_unique(list_filter(json_keys(payload), lambda key: NOT list_contains(fields, key)))::INTEGER
        AS extra_keys
FROM spellings LEFT JOIN instants USING (spelling), declared
WHERE event_id IS NOT NULL
