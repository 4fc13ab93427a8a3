WITH
-- include responses,
counts AS (
    SELECT poll_id, count(*) AS item_count, count(DISTINCT nullif(url, '')) AS url_count
    FROM items
    GROUP BY poll_id
)
SELECT
    poll_id,
    CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status <> 200 THEN 'http_error'
        WHEN body IS NULL THEN 'not_json'
        WHEN counts.item_count IS NULL THEN 'empty'
        ELSE 'ok'
    END AS outcome,
    coalesce(counts.item_count, 0) AS item_count,
    coalesce(counts.url_count, 0) AS url_count
FROM bodies LEFT JOIN counts USING (poll_id)
