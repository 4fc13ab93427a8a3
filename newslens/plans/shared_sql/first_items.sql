first_items AS (
    SELECT * FROM items
    WHERE url <> ''
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY poll_id, item_index) = 1
)
