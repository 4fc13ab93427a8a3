WITH
-- include articles,
-- include messages
SELECT hour, source, count(*) AS stored_rows, count(title) AS titled_rows
FROM (SELECT hour, source, title FROM articles UNION ALL SELECT hour, source, title FROM messages)
GROUP BY ALL
