WITH
-- include messages,
deliveries AS (
    SELECT hour, title, row_number() OVER w AS place, first_value(title) OVER w AS first_title
    FROM messages
    WHERE article_id <> ''
    WINDOW w AS (PARTITION BY article_id ORDER BY event_time, msg_offset)
)
SELECT
    hour,
    count(*) FILTER (place = 1) AS first_deliveries,
    count(*) FILTER (place > 1) AS resends,
    count(*) FILTER (title IS DISTINCT FROM first_title) AS changed_resends
FROM deliveries
GROUP BY hour
