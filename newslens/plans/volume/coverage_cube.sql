WITH
-- include articles
SELECT
    grouping(day, source_country, detected_lang, sentiment)::INTEGER AS level,
    day, source_country, detected_lang, sentiment,
    count(*) AS articles,
    count(DISTINCT source) AS sources,
    avg(score) AS mean_score
FROM articles
GROUP BY CUBE (day, source_country, detected_lang, sentiment)
HAVING count(*) > 0
