WITH
-- include messages,
first_uses AS (
    SELECT lower(word) AS term, source, min(event_time) AS used_at
    FROM (SELECT *, unnest(regexp_extract_all(title, '[\p{L}\p{Nd}]+')) AS word FROM messages)
    WHERE source NOT IN ('', 'unknown')
    GROUP BY ALL
)
SELECT term, min(used_at) AS first_seen, list_sort(list(used_at))[5] AS emerged_at
FROM first_uses
GROUP BY term
HAVING emerged_at <= first_seen + INTERVAL 6 HOUR
    AND first_seen >= (SELECT min(event_time) + INTERVAL 24 HOUR FROM messages)
