WITH
-- include entries,
-- include matching_entries,
first_items AS (
    SELECT * FROM matching_entries
    WHERE url <> ''
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY url)
),
-- include article_events
SELECT url, title, source, source_country, published_at, to_json(article_events)::VARCHAR AS payload
FROM article_events
