WITH
-- include messages
SELECT
    article_id, title, source, source_country,
    min(event_time) OVER w AS first_seen,
    max(event_time) OVER w AS last_seen,
    count(*) OVER w AS deliveries
FROM messages
WHERE article_id <> ''
WINDOW w AS (PARTITION BY article_id)
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY event_time DESC, msg_offset DESC) = 1
