recent_entries AS (
    SELECT e.*, coalesce(instant, fetched_at) AS seen_at, instant IS NULL AS used_fallback
    FROM entries e LEFT JOIN instants ON spelling = seendate
    WHERE seen_at > (SELECT max(fetched_at) - INTERVAL 24 HOUR FROM entries)
        AND seen_at <= (SELECT max(fetched_at) FROM entries)
)
