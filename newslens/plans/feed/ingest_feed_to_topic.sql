WITH
-- include responses,
-- include first_items,
-- include article_events
SELECT * FROM article_events
