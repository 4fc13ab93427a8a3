article_events AS (
    SELECT
        url AS article_id,
        'sustainability_energy_climate' AS theme,
        coalesce(nullif(source_common_name, ''), nullif(domain, ''), 'unknown') AS source,
        coalesce(nullif(source_country, ''), 'unknown') AS source_country,
        coalesce(nullif(title, ''), nullif(description, ''), 'Untitled') AS title,
        url,
        coalesce(nullif(seendate, ''), strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'))
            AS published_at,
        'gdelt_doc_api' AS provider
    FROM first_items
)
