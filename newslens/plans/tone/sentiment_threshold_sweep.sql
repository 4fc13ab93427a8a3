WITH labelled AS (
    SELECT threshold, sentiment, CASE
        WHEN sentiment IS NULL THEN NULL
        WHEN detected_lang <> 'en' OR isnan(sentiment_score) THEN 'neutral'
        WHEN sentiment_score >= threshold THEN 'positive'
        WHEN sentiment_score <= -threshold THEN 'negative'
        ELSE 'neutral'
    END AS label
    FROM (SELECT unnest([0.01, 0.05, 0.1, 0.25, 0.5])::DOUBLE AS threshold)
    LEFT JOIN articles_enriched ON true
)
SELECT
    threshold,
    count(*) FILTER (label = 'positive') AS positive,
    count(*) FILTER (label = 'negative') AS negative,
    count(*) FILTER (label = 'neutral') AS neutral,
    count(*) FILTER (label <> sentiment) AS changed
FROM labelled
GROUP BY threshold
