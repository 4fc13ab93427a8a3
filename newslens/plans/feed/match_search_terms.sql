WITH
-- include entries,
-- include matching_entries
SELECT entry_id, url, title, array_to_string(terms, ',') AS terms FROM matching_entries
