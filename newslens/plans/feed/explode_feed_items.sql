WITH
-- include responses
SELECT * FROM items
