WITH
-- include articles
SELECT
    'volume_per_minute' AS panel, date_trunc('minute', event_time) AS time,
    NULL::VARCHAR AS label, NULL::VARCHAR AS sentiment, count(*) AS count
FROM articles GROUP BY 2
UNION ALL
SELECT 'sentiment_trend', hour, NULL, sentiment, count(*) FROM articles GROUP BY 2, 4
UNION ALL
SELECT 'sentiment_by_source', NULL, source, sentiment, count(*) FROM articles GROUP BY 3, 4
UNION ALL
SELECT 'sentiment_distribution', NULL, NULL, sentiment, count(*) FROM articles GROUP BY 4
UNION ALL (
    SELECT 'top_languages', NULL, detected_lang, NULL, count(*)
    FROM articles GROUP BY 3 ORDER BY 5 DESC, 3 LIMIT 15
)
UNION ALL (
    SELECT 'top_sources', NULL, source, NULL, count(*)
    FROM articles GROUP BY 3 ORDER BY 5 DESC, 3 NULLS LAST LIMIT 20
)
