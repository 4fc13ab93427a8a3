WITH
-- include entries,
-- include matching_entries,
spellings AS (SELECT seendate AS spelling FROM entries),
-- include instants,
-- include recent_entries
SELECT
    row_number() OVER (ORDER BY seen_at DESC, url NULLS LAST, entry_id)::INTEGER AS rank,
    entry_id, url, title, seen_at
FROM recent_entries SEMI JOIN matching_entries USING (entry_id)
QUALIFY rank <= 200
