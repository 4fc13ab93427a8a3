WITH
-- include articles,
texts AS (
    SELECT DISTINCT md5(coalesce(title, '')) AS id, coalesce(title, '') AS text
    FROM articles
    WHERE detected_lang = 'en' AND score IS NULL
),
-- include scores,
mended AS (
    SELECT a.*, CASE WHEN detected_lang = 'en' THEN coalesce(score, new_score) END AS final
    FROM articles a LEFT JOIN scores ON id = md5(coalesce(title, ''))
)
SELECT DISTINCT
    title, source, source_country, detected_lang,
    CASE WHEN final >= 0.05 THEN 'positive' WHEN final <= -0.05 THEN 'negative' ELSE 'neutral' END
        AS sentiment,
    final AS sentiment_score,
    event_time
FROM mended
