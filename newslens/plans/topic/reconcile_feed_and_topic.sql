WITH
-- include messages,
-- include entries,
fetched AS (SELECT url, count(*) AS n, min(fetched_at) AS first_fetched FROM entries GROUP BY url),
sent AS (SELECT url, count(*) AS n, min(event_time) AS first_sent FROM messages GROUP BY url)
SELECT
    url,
    coalesce(fetched.n, 0) AS feed_rows,
    coalesce(sent.n, 0) AS topic_rows,
    CASE
        WHEN fetched.n IS NULL THEN 'topic_only'
        WHEN sent.n IS NULL THEN 'missing'
        WHEN sent.n = 1 THEN 'delivered'
        ELSE 'repeated'
    END AS status,
    first_fetched,
    first_sent
FROM fetched FULL JOIN sent USING (url)
WHERE url <> ''
