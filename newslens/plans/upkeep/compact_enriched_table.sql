WITH
-- include articles
SELECT
    title, source, source_country, detected_lang, sentiment, sentiment_score, event_time,
    day AS event_date, count(*) AS copies
FROM articles
GROUP BY ALL
