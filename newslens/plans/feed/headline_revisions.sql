WITH
-- include entries,
compared AS (
    SELECT *, lag(title) OVER (PARTITION BY url ORDER BY entry_id) AS old_title
    FROM entries
    WHERE url <> '' AND title <> ''
)
SELECT
    url,
    row_number() OVER (PARTITION BY url ORDER BY entry_id) AS revision,
    entry_id, old_title, title AS new_title, fetched_at
FROM compared
WHERE old_title <> title
