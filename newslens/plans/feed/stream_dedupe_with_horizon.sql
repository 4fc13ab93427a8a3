WITH RECURSIVE
-- include entries,
numbered AS (
    SELECT entry_id, url, title, fetched_at,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at, entry_id) AS place
    FROM entries
    WHERE url <> ''
),
successors AS (
    SELECT sent.url, sent.place, min(later.place) AS next_place
    FROM numbered sent
    JOIN numbered later ON later.url = sent.url AND later.fetched_at > sent.fetched_at + INTERVAL 25 HOUR
    GROUP BY ALL
),
emitted AS (
    SELECT url, place FROM numbered WHERE place = 1
    UNION ALL
    SELECT url, next_place FROM emitted JOIN successors USING (url, place)
)
SELECT entry_id, url, title, fetched_at FROM numbered SEMI JOIN emitted USING (url, place)
