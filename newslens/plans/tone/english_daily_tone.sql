WITH
-- include articles
SELECT
    day,
    source,
    count(*) AS articles,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'negative') AS negative,
    avg(score) AS mean_score,
    (positive - negative) / count(*) AS net_tone
FROM articles
WHERE score IS NOT NULL
GROUP BY day, source
