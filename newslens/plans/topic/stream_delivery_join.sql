WITH
-- include messages,
-- include entries
SELECT entry_id, msg_offset, e.url, (epoch_us(event_time) - epoch_us(fetched_at)) / 1e6 AS delay_seconds
FROM entries e
LEFT JOIN messages m ON m.url = e.url AND event_time BETWEEN fetched_at AND fetched_at + INTERVAL 1 HOUR
WHERE e.url <> ''
