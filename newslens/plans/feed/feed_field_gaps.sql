WITH blanked AS (
    SELECT nullif(COLUMNS(* EXCLUDE (entry_id, fetched_at)), '') AS '\0' FROM feed_entries
)
SELECT
    domain,
    count(*) AS entries,
    count(*) FILTER (url IS NULL) AS no_url,
    count(*) FILTER (title IS NULL AND description IS NOT NULL) AS title_from_description,
    count(*) FILTER (title IS NULL AND description IS NULL) AS untitled,
    count(*) FILTER (source_common_name IS NULL AND domain IS NOT NULL) AS source_from_domain,
    count(*) FILTER (source_common_name IS NULL AND domain IS NULL) AS unknown_source,
    count(*) FILTER (source_country IS NULL) AS unknown_country,
    count(*) FILTER (seendate IS NULL) AS no_seendate
FROM blanked
GROUP BY domain
