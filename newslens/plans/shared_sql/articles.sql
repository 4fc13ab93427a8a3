articles AS (
    SELECT
        * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
        make_timestamp(epoch_us(event_time))::DATE AS day,
        date_trunc('hour', make_timestamp(epoch_us(event_time))) AS hour,
        CASE WHEN detected_lang = 'en' AND sentiment_score BETWEEN -1 AND 1
            THEN sentiment_score END AS score,
        CASE WHEN source NOT IN ('', 'unknown') THEN source END AS named_source,
        CASE WHEN source_country NOT IN ('', 'unknown') THEN source_country END AS known_country,
        list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words
    FROM articles_enriched
)
