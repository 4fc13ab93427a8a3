WITH
-- include entries
SELECT url, entry_id, title, fetched_at, count(*) OVER (PARTITION BY url) AS copies
FROM entries ANTI JOIN seen_urls USING (url)
WHERE url <> ''
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY url)
