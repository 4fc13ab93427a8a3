WITH
-- include entries,
spellings AS (SELECT seendate AS spelling FROM entries),
-- include instants,
-- include recent_entries
SELECT entry_id, url, seen_at, used_fallback FROM recent_entries
