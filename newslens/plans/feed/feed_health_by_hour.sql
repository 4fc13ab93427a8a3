WITH
-- include responses,
-- include first_items,
polls AS (
    SELECT
        date_trunc('hour', fetched_at) AS hour,
        body IS NULL AS failed,
        (SELECT count(*) FROM items i WHERE i.poll_id = b.poll_id) AS listed,
        (SELECT count(*) FROM first_items f WHERE f.poll_id = b.poll_id) AS new
    FROM bodies b
)
SELECT
    hour,
    count(*) AS polls,
    count(*) FILTER (failed) AS failed_polls,
    count(*) FILTER (listed >= 200) AS full_polls,
    sum(listed)::BIGINT AS item_count,
    sum(new)::BIGINT AS new_urls
FROM polls
GROUP BY hour
