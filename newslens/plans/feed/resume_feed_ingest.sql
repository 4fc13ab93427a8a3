WITH
-- include responses,
-- include first_items,
-- include article_events
SELECT url, title, source, source_country FROM article_events
